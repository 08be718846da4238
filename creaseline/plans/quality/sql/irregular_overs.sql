SELECT
    match_id, inning, over_num, count(*) FILTER (is_legal) AS legal_balls,
    len(range(1, max(ball_num) + 1))
        - len(list_intersect(range(1, max(ball_num) + 1), list(ball_num))) AS missing_balls,
    count(DISTINCT bowler) AS bowlers,
    lead(over_num) OVER (PARTITION BY match_id, inning ORDER BY over_num) IS NULL AS last_over
FROM latest_balls
GROUP BY match_id, inning, over_num
QUALIFY legal_balls > 6 OR (legal_balls < 6 AND NOT last_over) OR missing_balls > 0
    OR bowlers <> 1 OR over_num < 0 OR over_num > 19
