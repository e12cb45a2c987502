SELECT metric, job, instance, ts, epoch_us(ts) AS micros, max(value) AS value,
       (SELECT epoch_us(max(ts)) FROM metric_samples) AS now
FROM metric_samples
WHERE isfinite(value)
GROUP BY metric, job, instance, ts
