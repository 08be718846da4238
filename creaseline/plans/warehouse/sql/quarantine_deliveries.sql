SELECT entry_no, e.match_id, inning, over_num, ball_num, e.load_date, CASE
    WHEN e.match_id IS NULL THEN 'no_match_id'
    WHEN m.match_id IS NULL THEN 'unknown_match'
    WHEN m.match_date IS NULL THEN 'undated_match'
    WHEN inning + over_num + ball_num IS NULL THEN 'no_position'
    WHEN batter IS NULL THEN 'no_batter'
    WHEN bowler IS NULL THEN 'no_bowler'
END AS reason
FROM entries e LEFT JOIN first_match_rows m ON m.match_id = e.match_id
WHERE reason IS NOT NULL
