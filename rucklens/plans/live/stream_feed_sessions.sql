-- uses: decode_event_messages
WITH lines AS (
    SELECT match_id, event_id, received_at,
           epoch_us(received_at)
               - lag(epoch_us(received_at)) OVER (PARTITION BY match_id ORDER BY received_at)
               > 600000000 AS after_pause
    FROM decode_event_messages JOIN event_messages USING (message_offset)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY match_id ORDER BY received_at) AS burst
    FROM lines
)
SELECT match_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS events, min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM numbered
GROUP BY match_id, burst
