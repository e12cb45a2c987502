-- uses: scored_events
SELECT scored_events.* EXCLUDE (team_id),
       players.* EXCLUDE (player_id),
       CASE players.team_id
           WHEN 1 THEN 'Стрела'
           WHEN 2 THEN 'Ак Барс'
           ELSE 'Команда ' || players.team_id
       END AS team_name
FROM scored_events JOIN players USING (player_id)
