-- uses: counter_rate, counter_increase
SELECT metric, job, instance, ts, 'rate' AS measure, rate AS value FROM counter_rate
UNION ALL
SELECT metric, job, instance, ts, 'increase', increase FROM counter_increase
