SELECT
    match_id, window_start, window_start + INTERVAL 30 MINUTES AS window_end, count(*) AS balls,
    sum(total_runs)::BIGINT AS runs, count(*) FILTER (is_wicket) AS wickets,
    count(*) FILTER (batsman_runs IN (4, 6)) AS boundaries
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, bowled_at) - to_minutes(unnest([0, 15])) AS window_start
    FROM entries WHERE match_id IS NOT NULL AND bowled_at IS NOT NULL
)
GROUP BY match_id, window_start
