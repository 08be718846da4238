WITH running AS (
    SELECT
        *, row_number() OVER w AS match_no, lag(runs) OVER w AS previous_runs,
        sum(runs) OVER w AS career, sum(runs) OVER (w ROWS 4 PRECEDING) AS recent
    FROM batter_scores
    WINDOW w AS (PARTITION BY player_name ORDER BY match_date, match_id)
), hundredths AS (
    SELECT *,
        (200 * recent + sign(recent) * least(match_no, 5)) // (2 * least(match_no, 5)) AS last_five,
        (200 * career + sign(career) * match_no) // (2 * match_no) AS all_so_far
    FROM running
)
SELECT
    player_name, match_id, match_date, match_no, runs AS match_runs, previous_runs,
    last_five / 100 AS avg_last_5, all_so_far / 100 AS career_avg,
    (last_five - all_so_far) / 100 AS form_delta
FROM hundredths
