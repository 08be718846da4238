WITH profiles AS (
    SELECT * FROM player_updates WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_name ORDER BY valid_from DESC, update_no DESC
    ) = 1
)
SELECT
    player_name, season, NULLIF(country, '') AS country, innings, runs,
    rank() OVER (PARTITION BY season ORDER BY runs DESC) AS season_rank
FROM batting_seasons LEFT JOIN profiles USING (player_name)
WHERE NOT COALESCE(retired, false)
