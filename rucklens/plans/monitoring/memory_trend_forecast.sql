-- uses: clean_samples
SELECT job, instance,
       count(*) AS samples,
       regr_slope(value, (micros - now) / 1e6) AS bytes_per_second,
       avg(value) + bytes_per_second * (3600 - avg((micros - now) / 1e6)) AS forecast_bytes,
       forecast_bytes > 1500000000 AS over_limit
FROM clean_samples
WHERE metric = 'ClickHouseMetrics_MemoryTracking' AND now - micros <= 3600000000
GROUP BY job, instance
HAVING count(*) >= 2
