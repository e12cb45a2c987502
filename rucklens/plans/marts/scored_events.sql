-- uses: events_with_zones
SELECT *,
       event_type = 'carry' AND gain_line BETWEEN -1 AND 1 AS carried,
       carried AND gain_line = 1 AS crossed,
       event_type = 'offload' AS offloaded,
       offloaded AND outcome = 'success' AS offload_held,
       event_type = 'tackle' AS tackled,
       tackled AND outcome = 'success' AS tackle_made
FROM events_with_zones
