WITH profiles AS (
    SELECT * FROM player_updates WHERE player_name <> '' AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_name ORDER BY valid_from DESC, update_no DESC
    ) = 1
)
SELECT
    COALESCE(s.player_name, p.player_name) AS player_name,
    CASE WHEN p.player_name IS NULL THEN 'unchanged' WHEN s.player_name IS NULL THEN 'inserted'
        ELSE 'updated' END AS action,
    NULLIF(country, '') AS country, NULLIF(batting_style, '') AS batting_style,
    NULLIF(bowling_style, '') AS bowling_style, NULLIF(player_role, '') AS player_role, dob,
    CASE WHEN retired THEN valid_from END AS valid_to, NOT COALESCE(retired, false) AS is_current
FROM players s FULL JOIN profiles p ON p.player_name = s.player_name
