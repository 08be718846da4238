WITH tosses AS (
    SELECT
        venue_name, city, toss_decision, count(*) AS total_matches,
        count(*) FILTER (toss_winner = winner) AS toss_wins,
        list(win_by_runs) FILTER (win_by_runs > 0) AS by_runs,
        list(win_by_wickets) FILTER (win_by_wickets > 0) AS by_wickets
    FROM matches WHERE winner || venue_name IS NOT NULL GROUP BY venue_name, city, toss_decision
)
SELECT
    * EXCLUDE (by_runs, by_wickets),
    (2000 * toss_wins + total_matches) // (2 * total_matches) / 10 AS win_pct_after_toss,
    (20 * list_sum(by_runs) + len(by_runs)) // (2 * len(by_runs)) / 10 AS avg_win_by_runs,
    (20 * list_sum(by_wickets) + len(by_wickets)) // (2 * len(by_wickets)) / 10 AS avg_win_by_wickets
FROM tosses
WHERE total_matches >= 10
ORDER BY win_pct_after_toss DESC, venue_name, toss_decision NULLS LAST
