-- uses: feed_lines
SELECT message_offset, line_no, raw_line, reason FROM feed_lines WHERE reason IS NOT NULL
