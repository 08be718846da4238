WITH targets AS (
    SELECT match_id, sum(total_runs) + 1 AS target FROM latest_balls WHERE inning = 1 GROUP BY 1
), chasers AS (
    SELECT match_id, min(batting_team) AS chaser FROM latest_balls WHERE inning = 2 GROUP BY 1
), scores AS (
    SELECT DISTINCT match_id, over_num,
        sum(total_runs) OVER (PARTITION BY match_id ORDER BY over_num) AS score
    FROM latest_balls WHERE inning = 2
)
SELECT match_id, over_num, (target - score)::BIGINT AS runs_needed, winner = chaser AS chaser_won
FROM scores
JOIN targets USING (match_id) JOIN chasers USING (match_id) JOIN first_match_rows USING (match_id)
WHERE match_date >= DATE '2024-01-01' AND winner IS NOT NULL AND chaser IS NOT NULL
