"""Metric names and job labels for the monitored servers."""

# Job labels: database servers, and the monitors that scrape them.
DATABASE_JOB = "clickhouse"
MONITOR_JOB = "prometheus"

#: 1 if a scrape succeeded, 0 if it failed.
UP = "up"

#: Number of entries a relay has queued for forwarding.
RELAY_QUEUE = "relay_queue_length"

# Database server gauges.
GAUGE_PREFIX = "ClickHouseMetrics_"
MEMORY = "ClickHouseMetrics_MemoryTracking"
LOAD_GAUGES = (
    "ClickHouseMetrics_Query",
    "ClickHouseMetrics_HTTPConnection",
    "ClickHouseMetrics_BackgroundMessageBrokerSchedulePoolTask",
)

# Database server counters.
COUNTER_PREFIX = "ClickHouseProfileEvents_"
INSERTS = "ClickHouseProfileEvents_InsertQuery"
FAILED_QUERIES = "ClickHouseProfileEvents_FailedQuery"
QUERY_COUNTERS = (
    "ClickHouseProfileEvents_Query",
    "ClickHouseProfileEvents_SelectQuery",
    INSERTS,
)
ERROR_COUNTERS = (FAILED_QUERIES, "ClickHouseProfileEvents_FailedInsertQuery")
DISK_COUNTERS = (
    "ClickHouseProfileEvents_ReadBufferFromFileDescriptorReadBytes",
    "ClickHouseProfileEvents_WriteBufferFromFileDescriptorWriteBytes",
)

#: Warning threshold for memory usage, in bytes.
MEMORY_LIMIT_BYTES = 1_500_000_000
