SELECT
    team1 AS team_a, team2 AS team_b, count(*) AS total_matches,
    count(*) FILTER (winner = team1) AS team_a_wins,
    count(*) FILTER (winner = team2) AS team_b_wins,
    count(*) - count(winner) AS no_result
FROM matches
WHERE team1 || team2 IS NOT NULL
GROUP BY team1, team2
