-- uses: scored_events
SELECT player_id, half,
       count(*) FILTER (tackled) AS tackle_attempts,
       count(*) FILTER (tackle_made) AS tackle_successes,
       round_even(100 * tackle_successes / greatest(tackle_attempts, 1) * 100, 0) / 100
           AS tackle_completion_pct
FROM scored_events
WHERE tackled
GROUP BY player_id, half
