SELECT player_name, season, innings, runs, average, strike_rate, sixes, fours, season_rank
FROM batting_seasons
