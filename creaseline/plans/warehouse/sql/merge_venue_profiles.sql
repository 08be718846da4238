WITH sources AS (
    SELECT
        venue_name, NULLIF(city, '') AS city, update_no, NULLIF(country, '') AS country, capacity,
        NULLIF(pitch_type, '') AS pitch_type
    FROM venue_updates WHERE venue_name <> ''
    UNION ALL BY NAME
    SELECT venue_name, city FROM match_rows WHERE venue_name IS NOT NULL
)
SELECT
    venue_name, city,
    CASE count(update_no) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
        ELSE 'updated' END AS action,
    COALESCE(any_value(country ORDER BY update_no DESC), 'India') AS country,
    any_value(capacity ORDER BY update_no DESC)::BIGINT AS capacity,
    any_value(pitch_type ORDER BY update_no DESC) AS pitch_type,
    count(DISTINCT update_no) AS surveys
FROM sources
GROUP BY venue_name, city
