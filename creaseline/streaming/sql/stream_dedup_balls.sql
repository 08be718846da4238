SELECT DISTINCT
    entry_no, match_id, inning::BIGINT AS inning, over_num::BIGINT AS over_num,
    ball_num::BIGINT AS ball_num, total_runs::BIGINT AS total_runs, load_date
FROM raw_deliveries
