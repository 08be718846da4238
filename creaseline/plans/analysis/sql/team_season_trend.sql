WITH seasons AS (
    SELECT
        team_name, season, count(*) AS matches_played, count(*) FILTER (won) AS wins,
        (2000 * wins + count(*)) // (2 * count(*)) AS tenths
    FROM team_results WHERE season IS NOT NULL GROUP BY team_name, season
)
SELECT
    team_name, season, matches_played, wins, tenths / 10 AS win_pct,
    lag(season) OVER w AS previous_season, (tenths - lag(tenths) OVER w) / 10 AS win_pct_change,
    sum(2000 * wins + matches_played) OVER w // sum(2 * matches_played) OVER w / 10
        AS win_pct_to_date
FROM seasons
WINDOW w AS (PARTITION BY team_name ORDER BY season)
