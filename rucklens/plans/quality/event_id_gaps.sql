SELECT match_id,
       lag(event_id, 1, 0) OVER (PARTITION BY match_id ORDER BY event_id) + 1 AS gap_start,
       event_id - 1 AS gap_end,
       event_id - gap_start AS missing
FROM (SELECT DISTINCT match_id, event_id FROM match_events WHERE event_id >= 1)
QUALIFY missing > 0
