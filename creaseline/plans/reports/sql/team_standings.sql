SELECT * FROM team_seasons WHERE season = 2024
ORDER BY win_pct DESC, team_name
