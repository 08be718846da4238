SELECT
    m.season, count(*) AS balls,
    count(*) FILTER (e.load_date - m.match_date > 7) AS late_balls,
    count(*) FILTER (e.load_date < m.load_date) AS balls_before_match_row,
    quantile_cont(e.load_date - m.match_date, 0.5) AS median_days,
    quantile_cont(e.load_date - m.match_date, 0.99) AS p99_days,
    max(e.load_date - m.match_date) AS max_days
FROM entries e JOIN first_match_rows m ON m.match_id = e.match_id AND m.match_date IS NOT NULL
GROUP BY m.season
