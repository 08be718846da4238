WITH turns AS (
    SELECT *, won IS DISTINCT FROM lag(won) OVER (
        PARTITION BY team_name ORDER BY match_date, match_id
    ) AS turned
    FROM team_results WHERE match_date IS NOT NULL
), numbered AS (
    SELECT *, sum(turned::INT) OVER (PARTITION BY team_name ORDER BY match_date, match_id) AS n
    FROM turns
)
SELECT
    team_name, n::BIGINT AS streak_no, CASE WHEN won THEN 'won' ELSE 'lost' END AS outcome,
    count(*) AS matches, min(match_date) AS first_date, max(match_date) AS last_date,
    n = max(n) OVER (PARTITION BY team_name) AS is_ongoing
FROM numbered
GROUP BY team_name, n, won
