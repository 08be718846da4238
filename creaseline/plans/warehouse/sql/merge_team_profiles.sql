WITH updates AS (
    SELECT *, row_number() OVER (ORDER BY valid_from, update_no) AS place
    FROM (SELECT DISTINCT * FROM team_updates WHERE team_name <> '' AND valid_from IS NOT NULL)
), profiles AS (
    SELECT * FROM updates QUALIFY place = max(place) OVER (PARTITION BY team_name)
), merged AS (
    SELECT
        COALESCE(t.team_name, p.team_name) AS team_name,
        CASE WHEN p.team_name IS NULL THEN 'unchanged' WHEN t.team_name IS NULL THEN 'inserted'
            ELSE 'updated' END AS action,
        NULLIF(short_name, '') AS short_name, NULLIF(home_city, '') AS home_city,
        NULLIF(home_ground, '') AS home_ground, founded_year::BIGINT AS founded_year,
        (
            SELECT min(later.valid_from) FROM updates later
            WHERE later.former_name = COALESCE(t.team_name, p.team_name)
                AND later.place > COALESCE(p.place, 0)
        ) AS valid_to
    FROM teams t FULL JOIN profiles p ON p.team_name = t.team_name
)
SELECT *, valid_to IS NULL AS is_current FROM merged
