-- uses: active_player_metrics
SELECT row_number() OVER (
           ORDER BY gain_line_success_pct DESC,
                    match_id, player_id, player_name, team_id, position, position_group
       )::INTEGER AS row_no,
       player_name, carry_attempts, gain_line_success_pct, offload_attempts, offload_success_pct,
       tackle_attempts, tackle_completion_pct
FROM active_player_metrics
QUALIFY row_no <= 10
