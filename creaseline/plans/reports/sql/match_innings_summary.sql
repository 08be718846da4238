SELECT
    match_id, inning, batting_team, total_runs, total_wickets, overs_tenths / 10 AS total_overs,
    rate_hundredths / 100 AS run_rate, powerplay_runs, middle_runs, death_runs
FROM loaded_innings
WHERE match_id = (SELECT max(match_id) FROM loaded_balls) AND batting_team IS NOT NULL
