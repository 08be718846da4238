WITH careers AS (
    SELECT
        batter, match_id, match_date, inning, over_num, ball_num,
        (sum(batsman_runs) OVER w)::BIGINT AS career_runs, count(*) OVER w AS career_balls
    FROM latest_balls JOIN first_match_rows USING (match_id)
    WHERE batter IS NOT NULL AND match_date IS NOT NULL
    WINDOW w AS (PARTITION BY batter ORDER BY match_date, match_id, inning, over_num, ball_num)
)
SELECT * FROM (
    SELECT
        batter AS player_name, unnest(range(500, career_runs + 1, 500)) AS milestone,
        * EXCLUDE (batter)
    FROM careers
)
QUALIFY career_balls = min(career_balls) OVER (PARTITION BY player_name, milestone)
