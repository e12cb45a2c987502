-- uses: gauge_steps
SELECT *
FROM gauge_steps
WHERE metric IN ('ClickHouseMetrics_MemoryTracking', 'ClickHouseMetrics_Query',
                 'ClickHouseMetrics_HTTPConnection',
                 'ClickHouseMetrics_BackgroundMessageBrokerSchedulePoolTask')
