-- uses: counter_steps
SELECT metric, job, instance, ts, increase FROM counter_steps WHERE seconds = 300
