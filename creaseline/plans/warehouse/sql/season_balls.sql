SELECT season, count(DISTINCT match_id) AS matches, count(*) AS balls,
    sum(total_runs)::BIGINT AS total_runs
FROM loaded_balls GROUP BY season
