-- uses: rostered_events
SELECT player_name,
       count(*) FILTER (field_zone = 'own_22') AS own_22,
       count(*) FILTER (field_zone = 'midfield') AS midfield,
       count(*) FILTER (field_zone = 'opp_22') AS opp_22,
       count(*) AS total
FROM rostered_events
GROUP BY player_name
