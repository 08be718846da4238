WITH careers AS (
    SELECT player_name, list(100 * runs ORDER BY match_date DESC, match_id DESC) AS scores
    FROM batter_scores WHERE season = 2024 GROUP BY player_name
), hundredths AS (
    SELECT player_name, [
        (2 * list_sum(part) + sign(list_sum(part)) * len(part)) // (2 * len(part))
        FOR part IN [scores[:5], scores]
    ] AS means
    FROM careers
)
SELECT
    player_name, means[1] / 100 AS avg_last_5, means[2] / 100 AS career_avg,
    (means[1] - means[2]) / 100 AS form_delta
FROM hundredths
WHERE means[2] > 500
ORDER BY form_delta DESC, player_name
LIMIT 20
