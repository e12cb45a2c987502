-- uses: rostered_events
SELECT DISTINCT team_name FROM rostered_events
