-- The cleaned feeds on which the query definitions build. Rounding is done in whole numbers,
-- with halves away from zero, because DuckDB divides decimals as doubles.
WITH match_rows AS (
    SELECT
        row_no, match_id, match_date,
        CASE WHEN regexp_full_match(trim(split_part(season, '/', 1)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(split_part(season, '/', 1)) AS BIGINT) END AS season,
        NULLIF(venue, '') AS venue_name, NULLIF(city, '') AS city,
        NULLIF(team1, '') AS team1, NULLIF(team2, '') AS team2,
        NULLIF(toss_winner, '') AS toss_winner, NULLIF(toss_decision, '') AS toss_decision,
        NULLIF(winner, '') AS winner,
        COALESCE(win_by_runs, 0)::BIGINT AS win_by_runs,
        COALESCE(win_by_wickets, 0)::BIGINT AS win_by_wickets,
        NULLIF(player_of_match, '') AS player_of_match, load_date
    FROM raw_matches
), entries AS (
    SELECT
        entry_no, match_id,
        inning::BIGINT AS inning, over_num::BIGINT AS over_num, ball_num::BIGINT AS ball_num,
        NULLIF(batting_team, '') AS batting_team, NULLIF(bowling_team, '') AS bowling_team,
        NULLIF(batter, '') AS batter, NULLIF(non_striker, '') AS non_striker,
        NULLIF(bowler, '') AS bowler,
        COALESCE(batsman_runs, 0)::BIGINT AS batsman_runs,
        COALESCE(extra_runs, 0)::BIGINT AS extra_runs,
        COALESCE(total_runs, 0)::BIGINT AS total_runs,
        COALESCE(byes, 0)::BIGINT + COALESCE(legbyes, 0) AS bye_runs,
        COALESCE(wides <> 0, false) AS is_wide, COALESCE(noballs <> 0, false) AS is_no_ball,
        COALESCE(byes <> 0, false) AS is_bye, COALESCE(legbyes <> 0, false) AS is_leg_bye,
        NOT COALESCE(wides <> 0 OR noballs <> 0, false) AS is_legal,
        COALESCE(batsman_runs = 4, false) AS is_boundary_four,
        COALESCE(batsman_runs = 6, false) AS is_boundary_six,
        COALESCE(is_wicket <> 0 OR player_dismissed <> '', false) AS is_wicket,
        CASE WHEN over_num < 6 THEN 'Powerplay' WHEN over_num < 15 THEN 'Middle'
            WHEN over_num >= 15 THEN 'Death' END AS phase,
        NULLIF(dismissal_kind, '') AS dismissal_kind,
        NULLIF(player_dismissed, '') AS player_dismissed, NULLIF(fielder, '') AS fielder,
        make_timestamp(epoch_us(bowled_at)) AS bowled_at, load_date
    FROM raw_deliveries
), teams AS (
    SELECT team1 AS team_name FROM match_rows WHERE team1 IS NOT NULL
    UNION SELECT team2 FROM match_rows WHERE team2 IS NOT NULL
), players AS (
    SELECT batter AS player_name FROM entries WHERE batter IS NOT NULL
    UNION SELECT bowler FROM entries WHERE bowler IS NOT NULL
    UNION SELECT non_striker FROM entries WHERE non_striker IS NOT NULL
), venues AS (
    SELECT venue_name, min(city) AS city FROM match_rows WHERE venue_name IS NOT NULL GROUP BY 1
), first_match_rows AS (
    SELECT * FROM match_rows
    WHERE row_no IN (SELECT min(row_no) FROM match_rows WHERE match_id NOTNULL GROUP BY match_id)
), contested_matches AS (
    SELECT * FROM first_match_rows WHERE team1 <> team2 AND (winner = team1 OR winner = team2)
), team_results AS (
    SELECT team1 AS team_name, winner = team1 AS won, * FROM contested_matches
    UNION ALL SELECT team2, winner = team2, * FROM contested_matches
), matches AS (
    SELECT m.* REPLACE (
        v.city AS city, t.team_name AS toss_winner, w.team_name AS winner,
        p.player_name AS player_of_match
    )
    FROM first_match_rows m
    LEFT JOIN venues v ON v.venue_name = m.venue_name
    LEFT JOIN teams t ON t.team_name = m.toss_winner
    LEFT JOIN teams w ON w.team_name = m.winner
    LEFT JOIN players p ON p.player_name = m.player_of_match
), loaded_balls AS (
    SELECT
        e.* REPLACE (bat.team_name AS batting_team, bowl.team_name AS bowling_team),
        m.match_date, m.season, m.venue_name
    FROM entries e
    JOIN first_match_rows m ON m.match_id = e.match_id AND m.match_date IS NOT NULL
    LEFT JOIN teams bat ON bat.team_name = e.batting_team
    LEFT JOIN teams bowl ON bowl.team_name = e.bowling_team
    WHERE inning + over_num + ball_num IS NOT NULL AND batter || bowler IS NOT NULL
), loaded_innings AS (
    SELECT *,
        (20 * balls + 6) // 12 AS overs_tenths,
        (1200 * total_runs + sign(total_runs) * balls) // (2 * balls) AS rate_hundredths
    FROM (
        SELECT
            match_id, match_date, season, venue_name, inning, batting_team, bowling_team,
            count(*) AS balls, sum(total_runs)::BIGINT AS total_runs,
            count(*) FILTER (is_wicket) AS total_wickets, sum(extra_runs)::BIGINT AS extras,
            (sum(total_runs) FILTER (phase = 'Powerplay'))::BIGINT AS powerplay_runs,
            (sum(total_runs) FILTER (phase = 'Middle'))::BIGINT AS middle_runs,
            (sum(total_runs) FILTER (phase = 'Death'))::BIGINT AS death_runs
        FROM loaded_balls GROUP BY ALL
    )
), latest_balls AS (
    SELECT *, COALESCE(lower(dismissal_kind) IN (
        'caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket'
    ), false) AS is_bowlers_wicket
    FROM entries
    WHERE match_id IS NOT NULL AND inning + over_num + ball_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, inning, over_num, ball_num ORDER BY entry_no DESC
    ) = 1
), batter_scores AS (
    SELECT batter AS player_name, match_id, match_date, season,
        sum(batsman_runs)::BIGINT AS runs, count(*) AS balls
    FROM loaded_balls GROUP BY ALL
), batting_seasons AS (
    SELECT *,
        (200 * runs + sign(runs) * outs) // NULLIF(2 * outs, 0) / 100 AS average,
        (20000 * runs + sign(runs) * balls) // (2 * balls) / 100 AS strike_rate,
        rank() OVER (PARTITION BY season ORDER BY runs DESC) AS season_rank
    FROM (
        SELECT
            batter AS player_name, season, count(DISTINCT match_id) AS innings,
            sum(batsman_runs)::BIGINT AS runs, max(batsman_runs) AS high_score,
            count(*) AS balls, count(*) FILTER (is_wicket) AS outs,
            count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes
        FROM loaded_balls GROUP BY ALL
    )
), bowling_seasons AS (
    SELECT *,
        (1200 * runs + sign(runs) * balls) // (2 * balls) / 100 AS economy,
        (200 * balls + wickets) // NULLIF(2 * wickets, 0) / 100 AS balls_per_wicket,
        rank() OVER (PARTITION BY season ORDER BY wickets DESC) AS season_rank
    FROM (
        SELECT
            bowler AS player_name, season, count(DISTINCT match_id) AS matches,
            sum(total_runs)::BIGINT AS runs, count(*) AS balls,
            count(*) FILTER (is_wicket) AS wickets
        FROM loaded_balls WHERE is_legal GROUP BY ALL
    )
), team_seasons AS (
    SELECT *, (2000 * wins + matches_played) // (2 * matches_played) / 10 AS win_pct
    FROM (
        SELECT team_name, season, count(*) AS matches_played,
            count(*) FILTER (winner = team_name) AS wins,
            count(*) FILTER (winner <> team_name) AS losses
        FROM teams JOIN matches ON team_name = team1 OR team_name = team2
        WHERE winner IS NOT NULL GROUP BY ALL
    )
)
