SELECT
    row_no, match_id, venue, count(*) AS balls,
    count(*) FILTER (d.load_date < m.load_date) AS early_balls,
    sum(COALESCE(total_runs, 0))::BIGINT AS total_runs
FROM raw_matches m JOIN raw_deliveries d USING (match_id)
WHERE abs(d.load_date - m.load_date) <= 30
GROUP BY row_no, match_id, venue
