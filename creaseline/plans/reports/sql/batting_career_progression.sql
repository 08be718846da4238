SELECT
    player_name, season, innings, runs, high_score, fours, sixes, strike_rate,
    average AS avg_runs, season_rank,
    (
        SELECT sum(earlier.runs) FROM batting_seasons earlier
        WHERE earlier.player_name = s.player_name AND (earlier.season <= s.season OR s.season ISNULL)
    )::BIGINT AS career_runs_to_date
FROM batting_seasons s
WHERE season_rank <= 10
ORDER BY season DESC NULLS FIRST, season_rank, player_name
