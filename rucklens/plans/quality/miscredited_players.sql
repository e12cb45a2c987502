SELECT match_id, team_id, player_id, count(*) AS events
FROM match_events AS e
WHERE team_id IN (1, 2)
  AND player_id IN (SELECT player_id FROM players)
  AND match_id IN (SELECT match_id FROM matches)
  AND NOT EXISTS (
      SELECT 1
      FROM matches AS m
      JOIN players AS p ON p.team_id = if(e.team_id = 1, m.home_team_id, m.away_team_id)
      WHERE m.match_id = e.match_id AND p.player_id = e.player_id
  )
GROUP BY ALL
