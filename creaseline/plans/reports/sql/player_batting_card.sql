SELECT
    season, innings, runs AS total_runs, high_score,
    (200 * runs + sign(runs) * balls) // (2 * balls) / 100 AS avg_per_ball,
    fours, sixes, strike_rate
FROM batting_seasons
WHERE player_name = (SELECT min(player_name) FROM players WHERE player_name ILIKE 'guest pl_y%')
ORDER BY season NULLS LAST
