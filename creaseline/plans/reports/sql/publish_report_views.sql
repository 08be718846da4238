SELECT
    'vw_batting_leaderboard' AS view_name, count(*) AS row_count,
    COALESCE(sum(runs), 0)::BIGINT AS total
FROM batting_seasons
UNION ALL
SELECT 'vw_bowling_leaderboard', count(*), COALESCE(sum(wickets), 0)::BIGINT FROM bowling_seasons
UNION ALL
SELECT 'vw_team_performance', count(*), COALESCE(sum(wins), 0)::BIGINT FROM team_seasons
UNION ALL
SELECT 'vw_head_to_head', count(DISTINCT (team1, team2)), count(*)
FROM first_match_rows WHERE team1 || team2 IS NOT NULL
