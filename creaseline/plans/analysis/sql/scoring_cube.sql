SELECT
    grouping(season, venue_name, phase) AS rolled_up, season, venue_name, phase,
    count(DISTINCT match_id) AS matches, count(*) AS balls, count(*) FILTER (is_wicket) AS wickets,
    sum(total_runs)::BIGINT AS runs, 6 * sum(total_runs)::DOUBLE / count(*) AS run_rate
FROM loaded_balls
GROUP BY CUBE (season, venue_name, phase)
HAVING count(*) > 0
