WITH sent AS (
    SELECT match_id, count(*) AS entries, sum(total_runs) AS sent_runs
    FROM entries WHERE inning + over_num + ball_num IS NOT NULL GROUP BY match_id
), latest AS (
    SELECT match_id, count(*) AS balls, sum(total_runs)::BIGINT AS runs
    FROM latest_balls GROUP BY match_id
)
SELECT match_id, sent.entries, balls, runs, (sent_runs - runs)::BIGINT AS surplus_runs
FROM sent JOIN latest USING (match_id) WHERE sent.entries > balls
