SELECT
    match_id, match_date AS full_date, season, venue_name, inning, over_num, ball_num,
    batter, bowler, non_striker, batting_team, bowling_team, batsman_runs, extra_runs, total_runs,
    is_wide, is_no_ball, is_bye, is_leg_bye, is_boundary_four, is_boundary_six, is_wicket,
    dismissal_kind, dismissed.player_name AS player_dismissed, fielders.player_name AS fielder, phase
FROM loaded_balls
LEFT JOIN players dismissed ON dismissed.player_name = loaded_balls.player_dismissed
LEFT JOIN players fielders ON fielders.player_name = loaded_balls.fielder
