SELECT
    match_id, COALESCE(sum(total_runs) FILTER (over_num < 10), 0)::BIGINT AS runs_at_10,
    count(*) FILTER (over_num < 10 AND is_wicket) AS wickets_at_10,
    sum(total_runs)::BIGINT AS final_runs
FROM latest_balls JOIN first_match_rows USING (match_id)
WHERE inning = 1 AND match_date >= DATE '2024-01-01'
GROUP BY match_id HAVING max(over_num) >= 10
