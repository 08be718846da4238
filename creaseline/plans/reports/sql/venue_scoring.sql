WITH samples AS (
    SELECT
        venue_name, count(DISTINCT match_id) AS total_matches,
        [list(10 * total_runs), list(rate_hundredths), list(10 * powerplay_runs)] AS parts
    FROM loaded_innings GROUP BY venue_name
), scaled AS (
    SELECT *, [
        (2 * list_sum(part) + sign(list_sum(part)) * list_count(part))
            // NULLIF(2 * list_count(part), 0)
        FOR part IN parts
    ] AS means
    FROM samples
)
SELECT
    venue_name, city, total_matches,
    means[1] / 10 AS avg_score, means[2] / 100 AS avg_rr, means[3] / 10 AS avg_pp
FROM scaled JOIN venues USING (venue_name)
WHERE total_matches >= 2
ORDER BY avg_score DESC, venue_name
LIMIT 15
