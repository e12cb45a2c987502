-- uses: rostered_events
SELECT *,
       events / sum(events) OVER (PARTITION BY player_name) AS share_of_player,
       rank() OVER (PARTITION BY player_name ORDER BY events DESC) AS rank_in_player,
       events / sum(events) OVER (PARTITION BY field_zone) AS share_of_zone,
       rank() OVER (PARTITION BY field_zone ORDER BY events DESC) AS rank_in_zone
FROM (SELECT player_name, field_zone, count(*) AS events FROM rostered_events GROUP BY ALL)
