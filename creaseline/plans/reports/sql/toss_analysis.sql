SELECT *, (2000 * toss_wins + total) // (2 * total) / 10 AS win_pct
FROM (
    SELECT
        venue_name, toss_decision, count(*) AS total,
        count(*) FILTER (toss_winner = winner) AS toss_wins
    FROM matches WHERE winner || venue_name IS NOT NULL GROUP BY ALL
)
WHERE total >= 3
ORDER BY win_pct DESC, venue_name, toss_decision NULLS LAST
LIMIT 20
