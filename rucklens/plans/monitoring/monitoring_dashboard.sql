-- uses: latest_values, gauge_series, counter_rate, counter_increase
SELECT *
FROM (
    SELECT 'availability' AS panel, *
    FROM latest_values WHERE metric = 'up' AND job IN ('clickhouse', 'prometheus')
    UNION ALL
    SELECT 'memory_now', * FROM latest_values WHERE metric = 'ClickHouseMetrics_MemoryTracking'
    UNION ALL
    SELECT if(metric LIKE '%MemoryTracking', 'memory', 'load'), * FROM gauge_series
    UNION ALL
    SELECT if(metric LIKE '%Bytes', 'disk_io', 'query_rate'), * FROM counter_rate
    UNION ALL
    SELECT 'errors', * FROM counter_increase
)
WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 1 HOUR
