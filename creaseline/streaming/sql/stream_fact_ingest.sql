SELECT
    sent.match_id, match_date, COALESCE(balls, 0) AS loaded, entries - COALESCE(balls, 0) AS rejected,
    COALESCE(runs, 0)::BIGINT AS total_runs
FROM (SELECT match_id, count(*) AS entries FROM raw_deliveries GROUP BY match_id) sent
LEFT JOIN first_match_rows USING (match_id)
LEFT JOIN (
    SELECT match_id, count(*) AS balls, sum(total_runs) AS runs FROM loaded_balls GROUP BY match_id
) USING (match_id)
