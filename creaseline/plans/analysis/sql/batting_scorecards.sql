WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, inning ORDER BY over_num, ball_num) AS n
    FROM latest_balls
), arrivals AS (
    SELECT match_id, inning, player_name, min(turn) AS turn
    FROM (
        SELECT match_id, inning, batter AS player_name, 2 * n AS turn FROM numbered
        UNION ALL SELECT match_id, inning, non_striker, 2 * n + 1 FROM numbered
    )
    WHERE player_name IS NOT NULL GROUP BY ALL
), faced AS (
    SELECT
        match_id, inning, batter AS player_name, sum(batsman_runs)::BIGINT AS runs,
        count(*) FILTER (NOT is_wide) AS balls_faced,
        count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes
    FROM numbered GROUP BY ALL
), dismissals AS (
    SELECT match_id, inning, player_dismissed AS player_name, n, dismissal_kind, bowler, fielder
    FROM numbered QUALIFY n = min(n) OVER (PARTITION BY match_id, inning, player_dismissed)
)
SELECT
    match_id, inning, player_name,
    rank() OVER (PARTITION BY match_id, inning ORDER BY turn) AS batting_position,
    COALESCE(runs, 0) AS runs, COALESCE(balls_faced, 0) AS balls_faced,
    COALESCE(fours, 0) AS fours, COALESCE(sixes, 0) AS sixes,
    n IS NOT NULL AS dismissed, dismissal_kind, bowler, fielder
FROM arrivals
LEFT JOIN faced USING (match_id, inning, player_name)
LEFT JOIN dismissals USING (match_id, inning, player_name)
