-- uses: rostered_events
SELECT match_id, player_id, player_name, team_id, team_name, position, position_group,
       count(*) FILTER (carried) AS carry_attempts,
       count(*) FILTER (crossed) AS gain_line_wins,
       round_even(100 * gain_line_wins / greatest(carry_attempts, 1) * 100, 0) / 100
           AS gain_line_success_pct,
       count(*) FILTER (offloaded) AS offload_attempts,
       count(*) FILTER (offload_held) AS offload_successes,
       round_even(100 * offload_successes / greatest(offload_attempts, 1) * 100, 0) / 100
           AS offload_success_pct,
       count(*) FILTER (tackled) AS tackle_attempts,
       count(*) FILTER (tackle_made) AS tackle_successes,
       round_even(100 * tackle_successes / greatest(tackle_attempts, 1) * 100, 0) / 100
           AS tackle_completion_pct
FROM rostered_events
GROUP BY match_id, player_id, player_name, team_id, team_name, position, position_group
