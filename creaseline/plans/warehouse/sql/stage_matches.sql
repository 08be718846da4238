SELECT * FROM match_rows
