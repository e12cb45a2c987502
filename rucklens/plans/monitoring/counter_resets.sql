-- uses: clean_samples
SELECT job, instance, ts,
       count(*) FILTER (value < previous) AS counters_reset,
       count(*) FILTER (previous > 0) AS counters_running
FROM (
    SELECT *, lag(value) OVER (PARTITION BY metric, job, instance ORDER BY ts) AS previous
    FROM clean_samples
    WHERE starts_with(metric, 'ClickHouseProfileEvents_')
)
GROUP BY job, instance, ts
HAVING counters_reset > 0
