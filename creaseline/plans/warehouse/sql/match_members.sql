SELECT
    match_id, match_date AS full_date, season, 'League' AS match_type, venue_name, city,
    team1 AS team_1, team2 AS team_2, toss_winner, toss_decision, winner,
    win_by_runs, win_by_wickets, player_of_match, false AS dl_applied
FROM matches
