-- uses: clean_samples
WITH readings AS (
    SELECT *,
           floor(micros / 60e6) AS minute_no,
           metric = 'ClickHouseProfileEvents_InsertQuery' AS is_counter,
           lag(value) OVER (PARTITION BY metric, job, instance ORDER BY ts) AS previous
    FROM clean_samples
    WHERE metric IN ('ClickHouseProfileEvents_InsertQuery', 'ClickHouseMetrics_MemoryTracking')
), servers AS (
    SELECT minute_no,
           sum(if(value < previous, value, value - previous)) FILTER (is_counter) AS inserts,
           max(value) FILTER (NOT is_counter) AS peak_memory
    FROM readings
    GROUP BY minute_no
), traffic AS (
    SELECT floor(epoch_us(received_at) / 60e6) AS minute_no, count(*) AS messages
    FROM event_messages
    GROUP BY ALL
)
SELECT to_timestamp(60 * minute_no) AS minute_start, coalesce(messages, 0) AS messages,
       coalesce(inserts, 0) AS inserts, peak_memory
FROM servers LEFT JOIN traffic USING (minute_no)
