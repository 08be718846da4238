WITH careers AS (
    SELECT
        player_name, count(*) AS matches, max(match_date) AS last_match_date,
        list(100 * runs ORDER BY match_date DESC, match_id DESC) AS scores
    FROM batter_scores GROUP BY player_name
), hundredths AS (
    SELECT *, [
        (2 * list_sum(part) + sign(list_sum(part)) * len(part)) // (2 * len(part))
        FOR part IN [scores[:5], scores]
    ] AS means
    FROM careers
)
SELECT
    player_name, matches, last_match_date, means[1] / 100 AS avg_last_5,
    means[2] / 100 AS career_avg, (means[1] - means[2]) / 100 AS form_delta
FROM hundredths
