-- uses: clean_samples
SELECT metric, job, instance, ts, value
FROM clean_samples
QUALIFY ts = max(ts) OVER (PARTITION BY metric, job, instance)
