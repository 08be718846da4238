WITH stored AS (
    SELECT
        match_id, match_date,
        1 + (load_date >= '2023-07-01')::BIGINT + (load_date >= '2024-07-01')::INT AS match_batch
    FROM match_rows WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_batch, row_no) = 1
), complete AS (
    SELECT
        match_id, total_runs,
        1 + (load_date >= '2023-07-01')::INT + (load_date >= '2024-07-01')::INT AS batch
    FROM entries WHERE inning + over_num + ball_num IS NOT NULL AND batter || bowler IS NOT NULL
)
SELECT
    stored.match_id, match_date, match_batch, count(batch) AS balls,
    count(*) FILTER (batch < match_batch) AS waited_balls,
    count(*) FILTER (batch > match_batch) AS late_balls,
    COALESCE(sum(total_runs), 0)::BIGINT AS total_runs
FROM stored LEFT JOIN complete ON complete.match_id = stored.match_id AND match_date IS NOT NULL
GROUP BY stored.match_id, match_date, match_batch
