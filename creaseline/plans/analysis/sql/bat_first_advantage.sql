SELECT
    venue_name, count(*) AS matches, count(*) FILTER (winner = team) AS bat_first_wins,
    (2000 * bat_first_wins + count(*)) // (2 * count(*)) / 10 AS bat_first_pct,
    min(total) FILTER (winner = team) AS lowest_defended,
    max(total) FILTER (winner <> team) AS highest_chased
FROM first_match_rows JOIN (
    SELECT match_id, min(batting_team) AS team, sum(total_runs)::BIGINT AS total
    FROM latest_balls WHERE inning = 1 GROUP BY match_id
) USING (match_id)
WHERE venue_name || winner || team IS NOT NULL
GROUP BY venue_name
