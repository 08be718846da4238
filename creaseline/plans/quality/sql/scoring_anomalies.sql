SELECT match_id, inning, over_num, ball_num, entry_no, anomaly
FROM (
    SELECT 'total_is_not_the_sum' AS anomaly, * FROM latest_balls
    WHERE total_runs <> batsman_runs + extra_runs
    UNION ALL SELECT 'extras_of_no_kind', * FROM latest_balls
    WHERE extra_runs <> 0 AND is_legal AND NOT is_bye AND NOT is_leg_bye
    UNION ALL SELECT 'bat_runs_off_a_wide', * FROM latest_balls
    WHERE is_wide AND batsman_runs <> 0
    UNION ALL SELECT 'negative_runs', * FROM latest_balls
    WHERE batsman_runs < 0 OR extra_runs < 0 OR total_runs < 0
    UNION ALL SELECT 'nobody_dismissed', * FROM latest_balls
    WHERE is_wicket AND player_dismissed IS NULL
    UNION ALL SELECT 'dismissed_player_not_batting', * FROM latest_balls
    WHERE player_dismissed <> batter AND player_dismissed <> non_striker
)
