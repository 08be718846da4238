SELECT
    city, isodow(match_date) - 1 AS day_of_week, dayname(match_date) AS day_name,
    isodow(match_date) >= 6 AS is_weekend,
    count(DISTINCT match_id) AS matches, count(*) AS innings,
    (20 * sum(total_runs) + sign(sum(total_runs)) * count(*)) // (2 * count(*)) / 10 AS avg_score
FROM loaded_innings LEFT JOIN venues USING (venue_name)
WHERE inning IN (1, 2) GROUP BY 1, 2, 3, 4
