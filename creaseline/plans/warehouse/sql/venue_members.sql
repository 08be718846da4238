SELECT DISTINCT
    venue_name, city, 'India' AS country, NULL::BIGINT AS capacity, NULL::VARCHAR AS pitch_type
FROM match_rows WHERE venue_name IS NOT NULL
