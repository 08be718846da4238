SELECT player_of_match AS player_name, season, count(*) AS awards,
    rank() OVER (PARTITION BY season ORDER BY count(*) DESC) AS season_rank
FROM first_match_rows WHERE player_of_match IS NOT NULL GROUP BY player_of_match, season
