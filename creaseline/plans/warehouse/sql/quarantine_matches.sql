SELECT row_no, match_id, match_date, winner, load_date,
    CASE WHEN match_id IS NULL THEN 'no_match_id' ELSE 'repeated_match_id' END AS reason
FROM raw_matches WHERE row_no NOT IN (SELECT row_no FROM first_match_rows)
