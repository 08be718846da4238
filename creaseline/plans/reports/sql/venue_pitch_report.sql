WITH samples AS (
    SELECT venue_name, count(DISTINCT match_id) AS total_matches, [
        list(10 * total_runs) FILTER (inning = 1), list(10 * total_runs) FILTER (inning = 2),
        list(10 * powerplay_runs), list(10 * death_runs), list(rate_hundredths)
    ] AS parts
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
    means[1] / 10 AS avg_1st_innings, means[2] / 10 AS avg_2nd_innings,
    (means[1] - means[2]) / 10 AS scoring_diff,
    means[3] / 10 AS avg_pp_runs, means[4] / 10 AS avg_death_runs, means[5] / 100 AS avg_run_rate,
    CASE WHEN means[1] > 1750 THEN 'Batting Paradise' WHEN means[1] < 1450 THEN 'Bowling Friendly'
        ELSE 'Balanced' END AS pitch_type_label
FROM scaled JOIN venues USING (venue_name)
WHERE total_matches >= 5
ORDER BY avg_1st_innings DESC NULLS FIRST, venue_name
