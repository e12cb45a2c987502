-- uses: samples_by_step
SELECT metric, job, instance, step_ts AS ts, arg_max(value, micros) AS value
FROM samples_by_step
GROUP BY metric, job, instance, step_ts
