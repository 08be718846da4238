SELECT
    team_name,
    CASE venue_name = ground WHEN true THEN 'home' WHEN false THEN 'elsewhere' ELSE 'unknown' END
        AS setting,
    count(*) AS matches_played, count(*) FILTER (won) AS wins,
    (2000 * wins + count(*)) // (2 * count(*)) / 10 AS win_pct
FROM (
    SELECT *, (
        SELECT NULLIF(home_ground, '') FROM team_updates u
        WHERE u.team_name = r.team_name AND u.valid_from <= r.match_date
        ORDER BY valid_from DESC, update_no DESC LIMIT 1
    ) AS ground
    FROM team_results r WHERE match_date IS NOT NULL
)
GROUP BY 1, 2
