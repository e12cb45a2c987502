-- uses: events_with_zones
SELECT * EXCLUDE (absolute_zone)
FROM events_with_zones
WHERE match_id IN (SELECT match_id FROM matches WHERE season = (SELECT max(season) FROM matches))
