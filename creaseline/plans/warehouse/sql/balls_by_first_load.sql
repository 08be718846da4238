SELECT
    entry_no, row_number() OVER (PARTITION BY entry_no) AS copy_no,
    match_id, inning, batting_team, bowling_team,
    CASE WHEN load_date < DATE '2023-07-01' THEN 1 ELSE 2 END AS first_load
FROM loaded_balls
