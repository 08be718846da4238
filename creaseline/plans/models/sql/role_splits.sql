WITH profiles AS (
    SELECT player_name, NULLIF(player_role, '') AS known_role, dob
    FROM player_updates WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_name ORDER BY valid_from DESC, update_no DESC
    ) = 1
)
SELECT player_name, known_role,
    CASE WHEN known_role IS NULL THEN 'unlabelled' WHEN month(dob) <= 3 THEN 'test' ELSE 'train' END
        AS split
FROM (SELECT DISTINCT unnest([batter, bowler]) AS player_name FROM entries)
LEFT JOIN profiles USING (player_name)
WHERE player_name IS NOT NULL
