SELECT
    match_id, match_date AS full_date, season, venue_name, city, team1 AS team_1, team2 AS team_2,
    toss_winner, toss_decision, winner, win_by_runs, win_by_wickets, player_of_match
FROM matches
WHERE match_date IS NOT NULL AND venue_name || team1 || team2 || toss_winner || winner IS NOT NULL
