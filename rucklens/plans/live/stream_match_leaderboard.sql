-- uses: first_run_end_to_end
SELECT match_id,
       row_number() OVER (
           PARTITION BY match_id
           ORDER BY gain_line_success_pct DESC,
                    player_id, player_name, team_id, position, position_group
       )::INTEGER AS row_no,
       player_id, player_name, team_name, carry_attempts, gain_line_wins, gain_line_success_pct
FROM first_run_end_to_end
WHERE carry_attempts + offload_attempts + tackle_attempts > 0
QUALIFY row_no <= 10
