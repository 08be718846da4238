SELECT player_name FROM players WHERE player_name ILIKE 'qx t_rval%' ORDER BY player_name LIMIT 1
