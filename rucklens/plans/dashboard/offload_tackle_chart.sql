-- uses: dashboard_refresh
SELECT row_no, player_name, avg_offload_pct, avg_tackle_pct
FROM dashboard_refresh
WHERE selection = 'all' AND chart = 'offload_tackle_chart'
