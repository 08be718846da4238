SELECT match_id, team1, team2, winner = team1 AS team1_won
FROM contested_matches WHERE match_date >= DATE '2024-01-01'
