-- uses: event_load_append
WITH match_events AS (SELECT * FROM event_load_append)
SELECT * FROM (${player_match_metrics})
