WITH played AS (
    SELECT
        player_name, count(DISTINCT match_id) AS matches,
        min(match_date) AS first_date, max(match_date) AS last_date
    FROM (SELECT unnest([batter, bowler]) AS player_name, match_id, match_date FROM loaded_balls)
    GROUP BY player_name
), batting AS (
    SELECT player_name, sum(balls)::BIGINT AS faced, sum(runs)::BIGINT AS scored, max(runs) AS best
    FROM batter_scores GROUP BY player_name
), bowling AS (
    SELECT
        bowler AS player_name, count(*) AS bowled, count(*) FILTER (is_wicket) AS taken,
        sum(total_runs)::BIGINT AS conceded
    FROM loaded_balls WHERE is_legal GROUP BY bowler
)
SELECT
    played.*, COALESCE(faced, 0) AS balls_faced, COALESCE(scored, 0) AS runs,
    best AS best_match_runs,
    (20000 * scored + sign(scored) * faced) // (2 * faced) / 100 AS strike_rate,
    COALESCE(bowled, 0) AS balls_bowled, COALESCE(taken, 0) AS wickets,
    (1200 * conceded + sign(conceded) * bowled) // (2 * bowled) / 100 AS economy
FROM played LEFT JOIN batting USING (player_name) LEFT JOIN bowling USING (player_name)
