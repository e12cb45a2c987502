SELECT *, events / sum(events) OVER (PARTITION BY player_id) AS share
FROM (
    SELECT player_id,
           least(floor(if(team_id = 1, x, 100 - x) / 10), 9)::INTEGER AS x_band,
           least(floor(if(team_id = 1, y, 68 - y) / 17), 3)::INTEGER AS y_band,
           count(*) AS events
    FROM (SELECT *, x_coord::DOUBLE AS x, y_coord::DOUBLE AS y FROM match_events)
    WHERE team_id IN (1, 2) AND x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 68
    GROUP BY ALL
)
