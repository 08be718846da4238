WITH headers AS (
    SELECT file_kind, file_no, split(regexp_extract(csv_text, '^[^\r\n]*'), ',') AS names
    FROM (
        SELECT 'matches' AS file_kind, * FROM match_files
        UNION ALL SELECT 'deliveries', * FROM delivery_files
    )
), expected AS (
    SELECT file_kind, finding, split(unnest(split(names, ' ')), '/') AS spellings
    FROM (
        VALUES
        ('matches', 'missing', 'id/match_id date venue city team1 team2'),
        ('matches', 'defaulted', 'season toss_winner toss_decision winner'),
        ('matches', 'defaulted', 'win_by_runs win_by_wickets player_of_match'),
        ('deliveries', 'missing', 'match_id/id batter/batsman bowler non_striker'),
        ('deliveries', 'defaulted', 'inning over ball batting_team bowling_team'),
        ('deliveries', 'defaulted', 'batsman_runs/batter_runs extra_runs/extras total_runs'),
        ('deliveries', 'defaulted', 'wides/wide_runs noballs/noball_runs'),
        ('deliveries', 'defaulted', 'byes/bye_runs legbyes/legbye_runs'),
        ('deliveries', 'defaulted', 'is_wicket dismissal_kind player_dismissed fielder')
    ) AS layout (file_kind, finding, names)
)
SELECT file_kind, file_no, spellings[1] AS column_name, finding
FROM headers JOIN expected USING (file_kind)
WHERE NOT list_has_any(names, spellings)
UNION
SELECT file_kind, file_no, name, 'ignored'
FROM (SELECT file_kind, file_no, unnest(names) AS name FROM headers)
ANTI JOIN (SELECT file_kind, unnest(spellings) AS name FROM expected) USING (file_kind, name)
