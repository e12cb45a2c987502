-- uses: scored_events
SELECT DISTINCT match_id, team_id, minute,
       count(*) OVER (PARTITION BY match_id, team_id, minute) AS events,
       count(*) OVER so_far AS events_so_far,
       coalesce(round_even(100 * count(*) FILTER (crossed) OVER so_far
                / nullif(count(*) FILTER (carried) OVER so_far, 0) * 100, 0) / 100, 0)
           AS gain_line_success_pct,
       coalesce(round_even(100 * count(*) FILTER (offload_held) OVER so_far
                / nullif(count(*) FILTER (offloaded) OVER so_far, 0) * 100, 0) / 100, 0)
           AS offload_success_pct,
       coalesce(round_even(100 * count(*) FILTER (tackle_made) OVER so_far
                / nullif(count(*) FILTER (tackled) OVER so_far, 0) * 100, 0) / 100, 0)
           AS tackle_completion_pct
FROM scored_events
WINDOW so_far AS (PARTITION BY match_id, team_id ORDER BY minute)
