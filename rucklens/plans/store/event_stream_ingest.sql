-- uses: event_stream_resume
SELECT * EXCLUDE (message_offset, line_no) FROM event_stream_resume
