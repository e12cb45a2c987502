-- uses: decode_event_messages
WITH match_events AS (SELECT * FROM decode_event_messages)
SELECT * FROM (${player_match_metrics})
