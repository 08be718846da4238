WITH careers AS (
    SELECT
        player_name,
        list(100 * runs ORDER BY match_date DESC, match_id DESC) AS scores,
        list(
            (20000 * runs + sign(runs) * balls) // (2 * balls)
            ORDER BY match_date DESC, match_id DESC
        ) AS rates
    FROM batter_scores GROUP BY player_name
), hundredths AS (
    SELECT player_name, [
        (2 * list_sum(part) + sign(list_sum(part)) * len(part)) // (2 * len(part))
        FOR part IN [scores[:5], scores, rates[:5], rates]
    ] AS means
    FROM careers
)
SELECT
    player_name, means[1] / 100 AS avg_last_5, means[2] / 100 AS career_avg,
    (means[1] - means[2]) / 100 AS form_delta,
    means[3] / 100 AS sr_last_5, means[4] / 100 AS career_sr,
    CASE WHEN 10 * means[1] > 12 * means[2] THEN '🔥 In Form'
        WHEN 10 * means[1] < 8 * means[2] THEN '❄️  Out of Form'
        ELSE '➡️  Average' END AS form_status
FROM hundredths
ORDER BY form_delta DESC, player_name
LIMIT 20
