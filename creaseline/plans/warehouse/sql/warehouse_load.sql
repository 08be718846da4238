SELECT *, rows_in - loaded AS rejected
FROM (
    SELECT 'dim_date' AS table_name, NULL::BIGINT AS rows_in, count(DISTINCT match_date) AS loaded
    FROM match_rows
    UNION ALL SELECT 'dim_venue', NULL, count(DISTINCT (venue_name, city))
    FROM match_rows WHERE venue_name IS NOT NULL
    UNION ALL SELECT 'dim_team', NULL, count(*) FROM teams
    UNION ALL SELECT 'dim_player', NULL, count(*) FROM players
    UNION ALL SELECT 'dim_match', (SELECT count(*) FROM match_rows), count(*) FROM first_match_rows
    UNION ALL SELECT 'fact_deliveries', (SELECT count(*) FROM entries), count(*) FROM loaded_balls
    UNION ALL SELECT 'fact_match_innings', NULL, count(*) FROM loaded_innings
)
