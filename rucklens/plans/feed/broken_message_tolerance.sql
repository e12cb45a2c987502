-- uses: broken_message_quarantine
SELECT message_offset // 100 - (message_offset % 100 < 0)::BIGINT AS block_no,
       count(*) AS messages,
       count(*) FILTER (broken) AS broken_messages,
       broken_messages > 1 AS over_limit
FROM (
    SELECT *, message_offset IN (SELECT message_offset FROM broken_message_quarantine) AS broken
    FROM event_messages
)
GROUP BY block_no
