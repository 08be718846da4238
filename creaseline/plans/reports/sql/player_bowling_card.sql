SELECT
    season, matches, balls AS balls_bowled, runs AS runs_given, wickets, economy,
    balls_per_wicket AS strike_rate
FROM bowling_seasons
WHERE player_name = (SELECT min(player_name) FROM players WHERE player_name ILIKE 'qx t_rval%')
ORDER BY season NULLS LAST
