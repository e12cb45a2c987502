SELECT *
FROM metric_samples
WHERE metric IN ('up', 'ClickHouseMetrics_MemoryTracking')
  AND job = 'clickhouse'
  AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 1 HOUR
