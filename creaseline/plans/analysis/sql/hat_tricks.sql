WITH bowled AS (
    SELECT *, row_number() OVER (
        PARTITION BY match_id, bowler ORDER BY inning, over_num, ball_num
    ) AS n
    FROM latest_balls WHERE is_legal AND bowler IS NOT NULL
), taken AS (
    SELECT *, n - row_number() OVER (PARTITION BY match_id, bowler ORDER BY n) AS run
    FROM bowled WHERE is_bowlers_wicket
)
SELECT match_id, bowler, inning, over_num, ball_num, count(*) OVER w AS wickets
FROM taken
WINDOW w AS (PARTITION BY match_id, bowler, run)
QUALIFY wickets >= 3 AND n = min(n) OVER w
