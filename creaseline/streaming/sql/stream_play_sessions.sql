WITH gaps AS (
    SELECT *, bowled_at - lag(bowled_at) OVER (PARTITION BY match_id ORDER BY bowled_at) AS gap
    FROM entries WHERE match_id IS NOT NULL AND bowled_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (
        PARTITION BY match_id ORDER BY bowled_at
    ) AS breaks
    FROM gaps
)
SELECT
    match_id, min(bowled_at) AS first_ball_at, max(bowled_at) AS last_ball_at, count(*) AS balls,
    sum(total_runs)::BIGINT AS runs
FROM numbered
GROUP BY match_id, breaks
