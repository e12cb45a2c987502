-- uses: player_match_metrics
SELECT 'all' AS selection, * FROM player_match_metrics
UNION ALL
SELECT 'chosen', * FROM player_match_metrics WHERE team_id IN (1, 2)
