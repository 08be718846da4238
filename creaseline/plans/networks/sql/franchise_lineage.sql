WITH RECURSIVE names AS (
    SELECT * FROM (
        SELECT unnest([team_name, former_name]) AS name FROM team_updates
        UNION SELECT unnest([team1, team2]) FROM first_match_rows
    ) WHERE name <> ''
), links AS (
    SELECT unnest([team_name, former_name]) AS name, unnest([former_name, team_name]) AS other
    FROM team_updates WHERE team_name <> '' AND former_name <> ''
), reach (start, name) AS (
    SELECT name, name FROM names
    UNION SELECT start, other FROM reach JOIN links USING (name)
), franchises AS (
    SELECT start, list(name) AS members FROM reach GROUP BY start
)
SELECT
    start AS team_name, list_min(members) AS franchise, len(members) AS name_count,
    (
        SELECT u.team_name FROM team_updates u
        WHERE list_contains(members, u.team_name) AND valid_from IS NOT NULL
        ORDER BY valid_from DESC, update_no DESC LIMIT 1
    ) AS current_name,
    (SELECT count(*) FROM first_match_rows WHERE list_contains(members, winner)) AS franchise_wins
FROM franchises
