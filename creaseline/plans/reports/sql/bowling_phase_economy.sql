WITH phases AS (
    SELECT
        bowler, season, phase,
        (1200 * sum(total_runs) + sign(sum(total_runs)) * count(*)) // (2 * count(*)) / 100 AS rate
    FROM loaded_balls WHERE is_legal GROUP BY bowler, season, phase
)
SELECT
    player_name, s.season, matches, wickets, economy AS overall_economy,
    early.rate AS pp_economy, late.rate AS death_economy, balls_per_wicket AS bowling_sr
FROM bowling_seasons s
LEFT JOIN phases early ON early.bowler = player_name AND early.phase = 'Powerplay'
    AND early.season IS NOT DISTINCT FROM s.season
LEFT JOIN phases late ON late.bowler = player_name AND late.phase = 'Death'
    AND late.season IS NOT DISTINCT FROM s.season
WHERE balls >= 120
ORDER BY economy, player_name, s.season NULLS LAST
LIMIT 20
