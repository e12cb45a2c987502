-- uses: dashboard_refresh
SELECT row_no, player_name, avg_gain_line_pct
FROM dashboard_refresh
WHERE selection = 'all' AND chart = 'gain_line_chart'
