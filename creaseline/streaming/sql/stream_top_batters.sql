SELECT player_name, season, runs, balls, season_rank FROM batting_seasons WHERE season_rank <= 15
