SELECT match_id,
       count(*) AS stored_events,
       count(*) FILTER (listings = 0) AS dropped_events,
       sum(greatest(listings - 1, 0))::BIGINT AS surplus_events,
       sum(listings)::BIGINT AS mart_events
FROM (
    SELECT match_id, (SELECT count(*) FROM players WHERE player_id = e.player_id) AS listings
    FROM match_events AS e
)
GROUP BY match_id
