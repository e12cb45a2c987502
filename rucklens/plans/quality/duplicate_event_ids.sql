SELECT match_id, event_id, count(*) AS copies, count(DISTINCT match_events) AS versions,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM match_events
GROUP BY match_id, event_id
HAVING copies > 1
