WITH daily AS (
    SELECT
        player_name, valid_from, NULLIF(country, '') AS country,
        NULLIF(batting_style, '') AS batting_style, NULLIF(bowling_style, '') AS bowling_style,
        NULLIF(player_role, '') AS player_role, dob, COALESCE(retired, false) AS retired
    FROM player_updates WHERE player_name <> '' AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, valid_from ORDER BY update_no DESC) = 1
), changes AS (
    SELECT *, [country, batting_style, bowling_style, player_role, dob::TEXT, retired::TEXT] AS state
    FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY player_name ORDER BY valid_from)
)
SELECT
    player_name, valid_from,
    lead(valid_from) OVER (PARTITION BY player_name ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current, country, batting_style, bowling_style, player_role, dob
FROM changes
QUALIFY NOT retired
