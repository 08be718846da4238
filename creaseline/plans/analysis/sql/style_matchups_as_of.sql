WITH profiles AS (
    SELECT * FROM player_updates WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, valid_from ORDER BY update_no DESC) = 1
)
SELECT
    NULLIF(bat.batting_style, '') AS batting_style, NULLIF(bowl.bowling_style, '') AS bowling_style,
    phase, count(*) AS balls, sum(batsman_runs)::BIGINT AS runs,
    count(*) FILTER (is_wicket) AS wickets, 100 * sum(batsman_runs)::DOUBLE / count(*) AS strike_rate
FROM loaded_balls b
ASOF LEFT JOIN profiles bat ON bat.player_name = b.batter AND b.match_date >= bat.valid_from
ASOF LEFT JOIN profiles bowl ON bowl.player_name = b.bowler AND b.match_date >= bowl.valid_from
GROUP BY 1, 2, 3
