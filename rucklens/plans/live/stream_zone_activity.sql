-- uses: player_zone_activity
SELECT * FROM player_zone_activity
