-- uses: events_with_zones, event_stream_ingest
SELECT * EXCLUDE (absolute_zone) FROM events_with_zones
UNION ALL
SELECT * FROM event_stream_ingest
