-- uses: alert_history, latest_values
WITH watched AS (
    SELECT alert, severity, job, instance
    FROM latest_values
    JOIN (VALUES
        ('ClickHouseDown', 'critical', 'up'),
        ('ClickHouseHighMemory', 'warning', 'ClickHouseMetrics_MemoryTracking'),
        ('ClickHouseFailedQueries', 'warning', 'ClickHouseProfileEvents_FailedQuery')
    ) AS rules(alert, severity, metric) USING (metric)
    WHERE metric <> 'up' OR job = 'clickhouse'
), history AS (
    SELECT *, ts + INTERVAL 30 SECOND > (SELECT max(ts) FROM metric_samples) AS is_last
    FROM alert_history
)
SELECT alert, severity, job, instance,
       coalesce(any_value(history.state) FILTER (is_last), 'inactive') AS state,
       any_value(active_since) FILTER (is_last) AS active_since,
       count(*) FILTER (history.state = 'pending') AS pending_evaluations,
       count(*) FILTER (history.state = 'firing') AS firing_evaluations,
       max(ts) FILTER (history.state = 'firing') AS last_fired_at
FROM watched LEFT JOIN history USING (alert, severity, job, instance)
GROUP BY alert, severity, job, instance
