WITH observations AS (
    SELECT
        o.over_num, count(*) FILTER (b.is_wicket AND b.over_num < o.over_num) AS wickets_lost,
        (sum(b.total_runs) FILTER (b.over_num >= o.over_num))::BIGINT AS to_come
    FROM (SELECT DISTINCT match_id, inning, over_num FROM latest_balls WHERE inning = 1) o
    JOIN latest_balls b USING (match_id, inning)
    GROUP BY match_id, o.over_num
)
SELECT
    over_num, wickets_lost, count(*) AS observations,
    sum(to_come)::DOUBLE / count(*) AS mean_runs_to_come, median(to_come) AS median_runs_to_come
FROM observations
GROUP BY over_num, wickets_lost
