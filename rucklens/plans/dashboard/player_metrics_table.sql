-- uses: dashboard_refresh
SELECT row_no, team_name, player_name, position, carry_attempts,
       gain_line_success_pct, offload_success_pct, tackle_completion_pct
FROM dashboard_refresh
WHERE selection = 'all' AND chart = 'player_metrics_table'
