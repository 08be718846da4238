WITH mentions AS (
    SELECT 'venue' AS dimension, venue_name AS member_name, city, load_date FROM match_rows
    UNION ALL SELECT 'team', unnest([team1, team2]), NULL, load_date FROM match_rows
    UNION ALL SELECT 'player', unnest([batter, bowler, non_striker]), NULL, load_date FROM entries
)
SELECT
    dimension, member_name, city,
    CASE WHEN min(load_date) < DATE '2023-07-01' THEN 1 ELSE 2 END::BIGINT AS first_load
FROM mentions WHERE member_name IS NOT NULL
GROUP BY dimension, member_name, city
