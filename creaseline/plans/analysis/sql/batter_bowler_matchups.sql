SELECT
    *, (20000 * runs + sign(runs) * balls) // (2 * balls) / 100 AS strike_rate,
    rank() OVER (PARTITION BY batter ORDER BY dismissals DESC) AS threat_rank
FROM (
    SELECT
        batter, bowler, count(DISTINCT match_id) AS matches, count(*) AS balls,
        sum(batsman_runs)::BIGINT AS runs, count(*) FILTER (player_dismissed = batter) AS dismissals
    FROM loaded_balls GROUP BY batter, bowler
)
