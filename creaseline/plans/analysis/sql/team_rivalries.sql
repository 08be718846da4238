SELECT
    least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, count(*) AS matches,
    count(*) FILTER (winner = least(team1, team2)) AS team_a_wins,
    count(*) FILTER (winner = greatest(team1, team2)) AS team_b_wins,
    count(*) FILTER (winner IS NULL) AS no_result,
    min(match_date) AS first_met, max(match_date) AS last_met,
    first(winner ORDER BY match_date DESC, match_id DESC)
        FILTER (winner IS NOT NULL AND match_date IS NOT NULL) AS last_winner
FROM first_match_rows
WHERE team1 <> team2 AND (winner IS NULL OR winner = team1 OR winner = team2)
GROUP BY 1, 2
