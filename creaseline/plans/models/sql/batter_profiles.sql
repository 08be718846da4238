SELECT
    batter AS player_name, count(*) AS balls,
    avg((batsman_runs = 0)::INT) AS dot_share, avg((batsman_runs = 1)::INT) AS single_share,
    avg((batsman_runs = 4)::INT) AS four_share, avg((batsman_runs = 6)::INT) AS six_share,
    avg(is_wicket::INT) AS wicket_share
FROM loaded_balls GROUP BY batter HAVING count(*) >= 60
