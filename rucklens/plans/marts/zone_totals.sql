-- uses: rostered_events
SELECT field_zone, count(*) AS total_events FROM rostered_events GROUP BY ALL
