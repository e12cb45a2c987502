-- uses: scored_events
SELECT player_id, field_zone,
       count(*) FILTER (carried) AS carry_attempts,
       count(*) FILTER (crossed) AS gain_line_wins,
       round_even(100 * gain_line_wins / greatest(carry_attempts, 1) * 100, 0) / 100
           AS gain_line_success_pct
FROM scored_events
WHERE carried
GROUP BY player_id, field_zone
