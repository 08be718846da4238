WITH team_mentions (source_column, name, match_id) AS (
    SELECT 'toss_winner', toss_winner, match_id FROM match_rows
    UNION ALL SELECT 'winner', winner, match_id FROM match_rows
    UNION ALL SELECT 'batting_team', batting_team, match_id FROM entries
    UNION ALL SELECT 'bowling_team', bowling_team, match_id FROM entries
), player_mentions (source_column, name, match_id) AS (
    SELECT 'player_of_match', player_of_match, match_id FROM match_rows
    UNION ALL SELECT 'player_dismissed', player_dismissed, match_id FROM entries
    UNION ALL SELECT 'fielder', fielder, match_id FROM entries
)
SELECT
    source_column, name AS unresolved_name, count(*) AS row_count,
    count(DISTINCT match_id) AS matches
FROM (
    SELECT * FROM team_mentions ANTI JOIN teams ON name = team_name
    UNION ALL SELECT * FROM player_mentions ANTI JOIN players ON name = player_name
)
WHERE name IS NOT NULL
GROUP BY source_column, name
