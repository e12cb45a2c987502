-- uses: rostered_events
SELECT match_id, team_id, team_name,
       count(*) FILTER (tackled) AS tackle_attempts,
       count(*) FILTER (tackle_made) AS tackle_successes,
       round_even(100 * tackle_successes / greatest(tackle_attempts, 1) * 100, 0) / 100
           AS tackle_completion_pct,
       tackle_completion_pct >= 80 AS meets_yardstick
FROM rostered_events
GROUP BY match_id, team_id, team_name
