-- uses: counter_steps
SELECT metric, job, instance, ts, increase / 60 AS rate FROM counter_steps WHERE seconds = 60
