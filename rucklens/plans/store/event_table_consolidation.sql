-- uses: events_with_zones
SELECT * EXCLUDE (absolute_zone) FROM events_with_zones
