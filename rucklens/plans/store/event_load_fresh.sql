-- uses: event_stream_resume
SELECT * EXCLUDE (message_offset, line_no)
FROM event_stream_resume
WHERE message_offset IN (
    SELECT message_offset
    FROM event_messages
    QUALIFY rank() OVER (ORDER BY floor(epoch(received_at) / 86400) DESC) = 1
)
