-- uses: gauge_steps, counter_increase
WITH breaches AS (
    SELECT 'ClickHouseDown' AS alert, 'critical' AS severity, 60 AS hold_seconds, *
    FROM gauge_steps WHERE metric = 'up' AND job = 'clickhouse' AND value = 0
    UNION ALL
    SELECT 'ClickHouseHighMemory', 'warning', 300, *
    FROM gauge_steps WHERE metric = 'ClickHouseMetrics_MemoryTracking' AND value > 1500000000
    UNION ALL
    SELECT 'ClickHouseFailedQueries', 'warning', 0, *
    FROM counter_increase WHERE metric = 'ClickHouseProfileEvents_FailedQuery' AND increase > 0
), runs AS (
    SELECT *,
           epoch(ts) - 30 * row_number() OVER (PARTITION BY alert, job, instance ORDER BY ts) AS run
    FROM breaches
    WHERE epoch_us(ts) % 30000000 = 0
)
SELECT alert, severity, job, instance, ts, value,
       min(ts) OVER (PARTITION BY alert, job, instance, run) AS active_since,
       if(epoch(ts) - epoch(active_since) >= hold_seconds, 'firing', 'pending') AS state
FROM runs
