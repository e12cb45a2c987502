-- uses: zone_heatmap
SELECT player_name, field_zone, events,
       events / sum(events) OVER () AS share,
       avg(place) OVER (PARTITION BY events) / count(*) OVER () AS percentile
FROM (SELECT *, row_number() OVER (ORDER BY events) AS place FROM zone_heatmap)
