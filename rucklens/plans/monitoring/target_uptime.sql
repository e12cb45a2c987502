-- uses: clean_samples
WITH scrapes AS (
    SELECT job, instance, value = 0 AS down,
           (micros - lag(micros) OVER (PARTITION BY job, instance ORDER BY ts)) / 1e6 AS silence,
           row_number() OVER (PARTITION BY job, instance ORDER BY ts)
               - row_number() OVER (PARTITION BY job, instance, value = 0 ORDER BY ts) AS run
    FROM clean_samples
    WHERE metric = 'up'
)
SELECT job, instance,
       count(*) AS samples,
       count(*) FILTER (down) AS down_samples,
       100 * count(*) FILTER (NOT down) / count(*) AS uptime_pct,
       count(DISTINCT run) FILTER (down) AS outages,
       coalesce(max(run_length) FILTER (down), 0) AS longest_outage_samples,
       max(silence) AS longest_silence_seconds
FROM (SELECT *, count(*) OVER (PARTITION BY job, instance, down, run) AS run_length FROM scrapes)
GROUP BY job, instance
