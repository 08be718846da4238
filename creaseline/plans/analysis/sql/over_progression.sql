WITH overs AS (
    SELECT
        match_id, inning, over_num, sum(total_runs)::BIGINT AS over_runs,
        count(*) FILTER (is_wicket) AS over_wickets,
        (sum(sum(total_runs)) OVER w)::BIGINT AS score,
        (sum(count(*) FILTER (is_wicket)) OVER w)::BIGINT AS wickets_lost,
        (sum(count(*) FILTER (is_legal)) OVER w)::BIGINT AS legal_balls
    FROM latest_balls GROUP BY match_id, inning, over_num
    WINDOW w AS (PARTITION BY match_id, inning ORDER BY over_num)
), targets AS (
    SELECT match_id, 2 AS inning, sum(total_runs)::BIGINT + 1 AS target
    FROM latest_balls WHERE latest_balls.inning = 1 GROUP BY match_id
)
SELECT
    overs.*, target - score AS runs_needed,
    CASE WHEN target > score AND legal_balls < 120
        THEN 6 * (target - score) / (120 - legal_balls) END AS required_rate
FROM overs LEFT JOIN targets USING (match_id, inning)
