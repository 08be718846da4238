SELECT
    match_id, inning, partnership_no,
    first(batter ORDER BY n) AS first_batter, first(non_striker ORDER BY n) AS first_non_striker,
    sum(total_runs)::BIGINT AS runs, count(*) AS balls,
    last(is_wicket ORDER BY n) AS ended_by_wicket, last(over_num ORDER BY n) AS end_over,
    last(score ORDER BY n)::BIGINT AS score_at_end
FROM (
    SELECT
        *, row_number() OVER w AS n, sum(total_runs) OVER w AS score,
        (1 + sum(is_wicket::INT) OVER w - is_wicket::INT)::BIGINT AS partnership_no
    FROM latest_balls
    WINDOW w AS (PARTITION BY match_id, inning ORDER BY over_num, ball_num)
)
GROUP BY match_id, inning, partnership_no
