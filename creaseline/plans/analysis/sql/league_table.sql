WITH innings AS (
    SELECT match_id, batting_team, sum(total_runs) AS runs,
        CASE WHEN count(*) FILTER (is_wicket) >= 10 THEN 120 ELSE count(*) FILTER (is_legal) END
            AS balls
    FROM latest_balls WHERE inning IN (1, 2) GROUP BY match_id, inning, batting_team
), batted AS (
    SELECT match_id, batting_team, sum(runs) AS runs, sum(balls) AS balls FROM innings GROUP BY ALL
), sides AS (
    SELECT match_id, season, winner,
        unnest([team1, team2]) AS team_name, unnest([team2, team1]) AS opponent
    FROM first_match_rows
    WHERE team1 <> team2 AND (winner IS NULL OR winner = team1 OR winner = team2)
), totals AS (
    SELECT team_name, season, count(*) AS played,
        count(*) FILTER (winner = team_name) AS won, count(*) FILTER (winner = opponent) AS lost,
        count(*) FILTER (winner IS NULL) AS no_result,
        COALESCE(sum(own.runs) FILTER (winner NOTNULL), 0)::BIGINT AS runs_for,
        COALESCE(sum(own.balls) FILTER (winner NOTNULL), 0)::BIGINT AS balls_for,
        COALESCE(sum(other.runs) FILTER (winner NOTNULL), 0)::BIGINT AS runs_against,
        COALESCE(sum(other.balls) FILTER (winner NOTNULL), 0)::BIGINT AS balls_against
    FROM sides s
    LEFT JOIN batted own ON own.match_id = s.match_id AND own.batting_team = team_name
    LEFT JOIN batted other ON other.match_id = s.match_id AND other.batting_team = opponent
    GROUP BY ALL
)
SELECT *, 2 * won + no_result AS points,
    6 * (runs_for / NULLIF(balls_for, 0) - runs_against / NULLIF(balls_against, 0)) AS net_run_rate
FROM totals
