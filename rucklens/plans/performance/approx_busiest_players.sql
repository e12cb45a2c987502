SELECT player_id, count(*) AS events, (SELECT count(*) FROM match_events) AS total_events
FROM match_events
GROUP BY player_id
HAVING 500 * count(*) >= (SELECT count(*) FROM match_events)
