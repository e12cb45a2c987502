SELECT min(message_offset) AS first_offset,
       max(message_offset) AS last_offset,
       count(*) AS copies,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS spread_seconds
FROM event_messages
WHERE regexp_matches(value, '[^ \t\r\n]')
GROUP BY value
HAVING count(*) > 1
