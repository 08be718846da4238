SELECT * FROM team_seasons
ORDER BY season DESC NULLS FIRST, win_pct DESC, team_name
