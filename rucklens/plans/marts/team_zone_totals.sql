-- uses: rostered_events
SELECT team_name, field_zone, count(*) AS events FROM rostered_events GROUP BY ALL
