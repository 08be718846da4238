SELECT
    match_id, inning::BIGINT AS inning, over_num::BIGINT AS over_num, ball_num::BIGINT AS ball_num,
    max(entry_no) AS entry_no,
    last(batter ORDER BY entry_no) AS batter, last(bowler ORDER BY entry_no) AS bowler,
    arg_max(COALESCE(batsman_runs, 0), entry_no)::BIGINT AS batsman_runs,
    arg_max(COALESCE(total_runs, 0), entry_no)::BIGINT AS total_runs,
    count(DISTINCT entry_no) AS versions,
    arg_max(COALESCE(total_runs, 0), entry_no)::BIGINT
        - arg_min(COALESCE(total_runs, 0), entry_no) AS run_change
FROM raw_deliveries
WHERE match_id IS NOT NULL AND inning IS NOT NULL AND over_num IS NOT NULL AND ball_num IS NOT NULL
GROUP BY match_id, inning, over_num, ball_num
