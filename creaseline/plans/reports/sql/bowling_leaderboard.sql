SELECT
    player_name, season, matches, wickets, economy, balls_per_wicket AS bowling_average, season_rank
FROM bowling_seasons
