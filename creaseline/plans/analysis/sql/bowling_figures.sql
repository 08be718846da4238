SELECT
    match_id, inning, bowler, count(*) FILTER (is_legal) AS legal_balls,
    sum(total_runs - bye_runs)::BIGINT AS runs_conceded,
    count(*) FILTER (is_bowlers_wicket) AS wickets,
    count(*) FILTER (is_legal AND total_runs = bye_runs) AS dot_balls,
    count(DISTINCT over_num) FILTER (in_maiden) AS maidens
FROM (
    SELECT *, sum(is_legal::INT) OVER w >= 6 AND sum(total_runs - bye_runs) OVER w = 0 AS in_maiden
    FROM latest_balls WHERE bowler IS NOT NULL
    WINDOW w AS (PARTITION BY match_id, inning, bowler, over_num)
)
GROUP BY match_id, inning, bowler
