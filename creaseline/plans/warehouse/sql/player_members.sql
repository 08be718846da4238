SELECT player_name, DATE '2025-07-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM players
