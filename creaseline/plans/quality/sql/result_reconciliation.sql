WITH innings AS (
    SELECT match_id, inning, sum(total_runs)::BIGINT AS runs, min(batting_team) AS team
    FROM latest_balls GROUP BY match_id, inning
)
SELECT ids.match_id, winner, one.runs AS first_runs, two.runs AS second_runs, CASE
    WHEN m.match_id IS NULL THEN 'no_match_row'
    WHEN winner IS NULL THEN 'no_result'
    WHEN one.runs + two.runs IS NULL THEN 'missing_innings'
    WHEN one.runs = two.runs THEN 'tie'
    WHEN one.runs > two.runs AND one.team IS DISTINCT FROM winner THEN 'winner_differs'
    WHEN one.runs < two.runs AND two.team IS DISTINCT FROM winner THEN 'winner_differs'
    WHEN one.runs > two.runs AND one.runs - two.runs <> win_by_runs THEN 'margin_differs'
    ELSE 'ok'
END AS status
FROM (SELECT match_id FROM first_match_rows UNION SELECT match_id FROM innings) ids
LEFT JOIN first_match_rows m ON m.match_id = ids.match_id
LEFT JOIN innings one ON one.match_id = ids.match_id AND one.inning = 1
LEFT JOIN innings two ON two.match_id = ids.match_id AND two.inning = 2
