SELECT
    player_name, season, count(*) FILTER (kind = 'caught') AS catches,
    count(*) FILTER (kind = 'run out') AS run_outs, count(*) FILTER (kind = 'stumped') AS stumpings,
    count(*) AS dismissals, rank() OVER (PARTITION BY season ORDER BY count(*) DESC) AS season_rank
FROM (
    SELECT fielder AS player_name, season, lower(dismissal_kind) AS kind FROM loaded_balls
    WHERE kind IN ('caught', 'run out', 'stumped') AND fielder IS NOT NULL
    UNION ALL
    SELECT bowler, season, 'caught' FROM loaded_balls
    WHERE lower(dismissal_kind) = 'caught and bowled'
)
GROUP BY player_name, season
