-- uses: scored_events
WITH appearances AS (
    SELECT player_id, match_id, match_date,
           row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id) AS cap
    FROM (SELECT DISTINCT player_id, match_id FROM match_events)
    JOIN (SELECT match_id, min(match_date) AS match_date FROM matches GROUP BY ALL) USING (match_id)
), recent_events AS (
    SELECT scored_events.* EXCLUDE (match_id), unnest(range(cap, cap + 5)) AS cap
    FROM scored_events JOIN appearances USING (player_id, match_id)
), form AS (
    SELECT player_id, cap,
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
    FROM recent_events
    GROUP BY player_id, cap
)
SELECT player_id, match_id, match_date, least(cap, 5)::INTEGER AS matches_counted,
       gain_line_success_pct, offload_success_pct, tackle_completion_pct
FROM appearances JOIN form USING (player_id, cap)
