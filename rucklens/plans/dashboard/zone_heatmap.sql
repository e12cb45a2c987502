-- uses: dashboard_refresh
SELECT row_no, player_name, field_zone, events
FROM dashboard_refresh
WHERE selection = 'all' AND chart = 'zone_heatmap'
