-- uses: scored_events
SELECT match_id, team_id, player_id,
       CASE WHEN carried THEN 'gain_line' ELSE event_type END AS kpi,
       crossed OR offload_held OR tackle_made AS successful
FROM scored_events
WHERE carried OR offloaded OR tackled
