WITH filters AS (
    SELECT season AS season_filter FROM first_match_rows UNION SELECT NULL
), form AS (
    SELECT season_filter, player_name, [
        (2 * list_sum(part) + sign(list_sum(part)) * len(part)) // (2 * len(part))
        FOR part IN [scores[:5], scores]
    ] AS means
    FROM (
        SELECT
            season_filter, player_name,
            list(100 * runs ORDER BY match_date DESC, match_id DESC) AS scores
        FROM filters JOIN batter_scores ON season_filter IS NULL OR season = season_filter
        GROUP BY season_filter, player_name
    )
), scoring AS (
    SELECT
        season_filter, venue_name,
        (20 * sum(total_runs) + sign(sum(total_runs)) * count(*)) // (2 * count(*)) / 10 AS score
    FROM filters JOIN loaded_innings ON season_filter IS NULL OR season = season_filter
    WHERE venue_name IS NOT NULL
    GROUP BY season_filter, venue_name HAVING count(DISTINCT match_id) >= 2
), tosses AS (
    SELECT
        season_filter, venue_name, toss_decision,
        (2000 * count(*) FILTER (toss_winner = winner) + count(*)) // (2 * count(*)) / 10 AS win_pct
    FROM filters JOIN matches ON season_filter IS NULL OR season = season_filter
    WHERE winner || venue_name IS NOT NULL
    GROUP BY season_filter, venue_name, toss_decision HAVING count(*) >= 3
)
SELECT 'top_batters' AS panel, season_filter, row_number() OVER (
    PARTITION BY season_filter ORDER BY season DESC NULLS FIRST, season_rank, player_name
) AS position, player_name AS label, runs::DOUBLE AS chart_value
FROM filters JOIN batting_seasons ON season_filter IS NULL OR season = season_filter
WHERE season_rank <= 15
UNION ALL
SELECT 'top_bowlers', season_filter, row_number() OVER (
    PARTITION BY season_filter ORDER BY season DESC NULLS FIRST, season_rank, player_name
), player_name, wickets
FROM filters JOIN bowling_seasons ON season_filter IS NULL OR season = season_filter
WHERE season_rank <= 15
UNION ALL
SELECT 'team_standings', season_filter, row_number() OVER (
    PARTITION BY season_filter ORDER BY season DESC NULLS FIRST, win_pct DESC, team_name
), team_name, win_pct
FROM filters JOIN team_seasons ON season_filter IS NULL OR season = season_filter
UNION ALL
SELECT 'venue_scoring', season_filter, row_number() OVER (
    PARTITION BY season_filter ORDER BY score DESC, venue_name
) AS place, venue_name, score
FROM scoring QUALIFY place <= 15
UNION ALL
SELECT 'season_player_form', season_filter, row_number() OVER (
    PARTITION BY season_filter ORDER BY means[1] - means[2] DESC, player_name
) AS place, player_name, (means[1] - means[2]) / 100
FROM form WHERE means[2] > 500 QUALIFY place <= 20
UNION ALL
SELECT 'toss_analysis', season_filter, row_number() OVER (
    PARTITION BY season_filter ORDER BY win_pct DESC, venue_name, toss_decision NULLS LAST
) AS place, venue_name, win_pct
FROM tosses QUALIFY place <= 20
