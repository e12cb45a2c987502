-- uses: selected_metrics, rostered_events
WITH means AS (
    SELECT selection, player_name,
           sum(round(gain_line_success_pct * 100)) / (100 * count(*)) AS avg_gain_line_pct,
           sum(round(offload_success_pct * 100)) / (100 * count(*)) AS avg_offload_pct,
           sum(round(tackle_completion_pct * 100)) / (100 * count(*)) AS avg_tackle_pct
    FROM selected_metrics
    GROUP BY ALL
), cells AS (
    SELECT 'all' AS selection, player_name, field_zone, count(*) AS events
    FROM rostered_events GROUP BY ALL
    UNION ALL
    SELECT 'chosen', player_name, field_zone, count(*)
    FROM rostered_events WHERE team_id IN (1, 2) GROUP BY ALL
), charts AS (
    SELECT selection, 'gain_line_chart' AS chart, player_name, avg_gain_line_pct,
           row_number() OVER (
               PARTITION BY selection ORDER BY avg_gain_line_pct DESC, player_name
           ) AS row_no
    FROM means QUALIFY row_no <= 20
    UNION ALL BY NAME
    SELECT selection, 'offload_tackle_chart' AS chart, player_name, avg_offload_pct, avg_tackle_pct,
           row_number() OVER (
               PARTITION BY selection ORDER BY avg_offload_pct DESC, player_name
           ) AS row_no
    FROM means QUALIFY row_no <= 15
    UNION ALL BY NAME
    SELECT *, 'player_metrics_table' AS chart,
           row_number() OVER (
               PARTITION BY selection
               ORDER BY match_id, player_id, player_name, team_id, position, position_group
           ) AS row_no
    FROM selected_metrics QUALIFY row_no <= 50
    UNION ALL BY NAME
    SELECT *, 'zone_heatmap' AS chart,
           row_number() OVER (
               PARTITION BY selection ORDER BY events DESC, player_name, field_zone
           ) AS row_no
    FROM cells QUALIFY row_no <= 10000
)
SELECT selection, chart, row_no::INTEGER AS row_no, player_name, team_name, position, field_zone,
       avg_gain_line_pct, avg_offload_pct, avg_tackle_pct, carry_attempts,
       gain_line_success_pct, offload_success_pct, tackle_completion_pct, events
FROM charts
