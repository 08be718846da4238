WITH found AS (
    SELECT min(player_name) AS player_name FROM players WHERE player_name ILIKE 'qx t_rval%'
), batting AS (
    SELECT season, innings, runs, strike_rate FROM batting_seasons JOIN found USING (player_name)
), bowling AS (
    SELECT season, balls, wickets, economy FROM bowling_seasons JOIN found USING (player_name)
)
SELECT
    COALESCE(batting.season, bowling.season) AS season,
    innings, runs AS total_runs, strike_rate, balls AS balls_bowled, wickets, economy
FROM batting FULL JOIN bowling ON batting.season IS NOT DISTINCT FROM bowling.season
