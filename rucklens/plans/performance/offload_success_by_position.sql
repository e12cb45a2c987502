-- uses: rostered_events
SELECT team_id, position,
       count(*) FILTER (offloaded) AS offload_attempts,
       count(*) FILTER (offload_held) AS offload_successes,
       round_even(100 * offload_successes / greatest(offload_attempts, 1) * 100, 0) / 100
           AS offload_success_pct
FROM rostered_events
WHERE offloaded
GROUP BY team_id, position
