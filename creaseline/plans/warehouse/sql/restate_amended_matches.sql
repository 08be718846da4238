WITH amended AS (
    SELECT m.* REPLACE (t.team_name AS winner)
    FROM match_rows m LEFT JOIN teams t ON t.team_name = m.winner
    WHERE row_no IN (SELECT max(row_no) FROM match_rows WHERE match_id NOTNULL GROUP BY match_id)
), complete AS (
    SELECT match_id, count(*) AS balls, sum(total_runs)::BIGINT AS runs FROM entries
    WHERE inning + over_num + ball_num IS NOT NULL AND batter || bowler IS NOT NULL GROUP BY 1
)
SELECT
    a.match_id, a.match_date AS full_date, a.season, a.venue_name, a.winner,
    a.match_date IS DISTINCT FROM m.match_date OR a.season IS DISTINCT FROM m.season
        OR a.venue_name IS DISTINCT FROM m.venue_name OR a.winner IS DISTINCT FROM m.winner
        AS changed,
    COALESCE(earlier.balls, 0) AS balls_before, COALESCE(later.balls, 0) AS balls,
    CASE WHEN later.balls > 0 THEN a.match_date END AS ball_date,
    CASE WHEN later.balls > 0 THEN a.venue_name END AS ball_venue,
    COALESCE(later.runs, 0) AS innings_runs
FROM amended a
JOIN matches m ON m.match_id = a.match_id
LEFT JOIN complete earlier ON earlier.match_id = m.match_id AND m.match_date IS NOT NULL
LEFT JOIN complete later ON later.match_id = a.match_id AND a.match_date IS NOT NULL
