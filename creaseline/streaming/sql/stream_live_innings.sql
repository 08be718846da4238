SELECT
    match_id, inning, (sum(total_runs) OVER w)::BIGINT AS score,
    count(*) FILTER (is_wicket) OVER w AS wickets, count(*) FILTER (is_legal) OVER w AS legal_balls,
    over_num AS last_over, ball_num AS last_ball, batter, bowler
FROM latest_balls
WINDOW w AS (PARTITION BY match_id, inning)
QUALIFY row_number() OVER (w ORDER BY over_num DESC, ball_num DESC) = 1
