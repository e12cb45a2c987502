-- uses: player_match_metrics
SELECT * FROM player_match_metrics JOIN matches USING (match_id)
