-- uses: player_match_metrics
SELECT * FROM player_match_metrics WHERE carry_attempts + offload_attempts + tackle_attempts > 0
