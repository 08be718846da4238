WITH cells AS (
    SELECT 'raw_matches' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_matches)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_deliveries', * FROM (SELECT COLUMNS(* EXCLUDE (bowled_at))::TEXT FROM raw_deliveries)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), required (table_name, column_name) AS (
    SELECT 'raw_matches', unnest(['match_id', 'match_date', 'venue'])
    UNION ALL
    SELECT 'raw_deliveries', unnest(['match_id', 'inning', 'over_num', 'ball_num', 'batter', 'bowler'])
), limits (table_name, column_name, most) AS (
    VALUES
    ('raw_matches', 'venue', 150), ('raw_matches', 'city', 80), ('raw_matches', 'team1', 100),
    ('raw_matches', 'team2', 100), ('raw_matches', 'toss_decision', 10),
    ('raw_deliveries', 'batter', 100), ('raw_deliveries', 'bowler', 100),
    ('raw_deliveries', 'non_striker', 100), ('raw_deliveries', 'player_dismissed', 100),
    ('raw_deliveries', 'dismissal_kind', 40)
)
SELECT
    table_name, column_name, 'not_null' AS rule,
    count(*) FILTER (COALESCE(cell, '') = '' AND cells.table_name IS NOT NULL) AS violations
FROM required LEFT JOIN cells USING (table_name, column_name) GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'length', count(*) FILTER (length(cell) > most)
FROM limits LEFT JOIN cells USING (table_name, column_name) GROUP BY 1, 2
UNION ALL
SELECT 'raw_matches', 'match_id', 'unique', count(match_id) - count(DISTINCT match_id)
FROM raw_matches
UNION ALL
SELECT 'raw_deliveries', 'match_id', 'foreign_key', count(match_id)
FROM raw_deliveries ANTI JOIN raw_matches USING (match_id)
