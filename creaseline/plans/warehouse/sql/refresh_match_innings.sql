SELECT
    match_id, match_date AS full_date, inning, batting_team, bowling_team, total_runs,
    total_wickets, overs_tenths / 10 AS total_overs, powerplay_runs, middle_runs, death_runs,
    extras, rate_hundredths / 100 AS run_rate
FROM loaded_innings
