-- uses: latest_values
SELECT job, instance, ts, value, CASE value WHEN 1 THEN 'UP' WHEN 0 THEN 'DOWN' END AS status
FROM latest_values
WHERE metric = 'up'
