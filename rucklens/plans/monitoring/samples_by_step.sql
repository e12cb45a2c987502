-- uses: clean_samples
SELECT *, to_timestamp(step / 1e6) AS step_ts
FROM (
    SELECT *, (floor(micros / 15e6)::BIGINT + unnest(range(22))) * 15000000 AS step
    FROM clean_samples
)
WHERE step BETWEEN micros AND least(micros + 300000000, now)
