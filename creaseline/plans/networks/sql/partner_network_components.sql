-- Only a player with no lower partner can name a circuit, so the search starts from those.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([batter, non_striker]) AS name, unnest([non_striker, batter]) AS other
    FROM entries
), batters AS (
    SELECT name, count(*) FILTER (name <> other) AS partners, min(other) AS lowest
    FROM links WHERE name IS NOT NULL GROUP BY name
), reach (start, name) AS (
    SELECT name, name FROM batters WHERE COALESCE(lowest >= name, true)
    UNION SELECT start, other FROM reach JOIN links USING (name) WHERE other > start
)
SELECT
    name AS player_name, min(start) AS component,
    count(*) OVER (PARTITION BY min(start)) AS component_size, partners
FROM reach JOIN batters USING (name)
GROUP BY name, partners
