SELECT player_name, season, innings, runs, average, strike_rate, sixes, fours, season_rank
FROM batting_seasons
WHERE season_rank <= 15
ORDER BY season DESC NULLS FIRST, season_rank, player_name
