-- uses: decode_event_messages
SELECT match_id,
       count(*) AS events,
       count(*) FILTER (delay > 60) AS late_events,
       count(*) FILTER (delay < 0) AS early_events,
       count(*) FILTER (event_time < newest) AS out_of_order,
       max(delay) AS max_lag_seconds
FROM (
    SELECT *,
           (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay,
           max(event_time) OVER (PARTITION BY match_id ORDER BY message_offset, line_no) AS newest
    FROM decode_event_messages JOIN event_messages USING (message_offset)
    WHERE epoch_us(event_time) <> 0
)
GROUP BY match_id
