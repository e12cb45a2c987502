-- uses: alert_history
SELECT alert, severity, job, instance, active_since,
       min(ts) FILTER (state = 'firing') AS fired_at,
       max(ts) AS last_active_at,
       count(*) AS evaluations,
       max(value) AS peak_value,
       max(ts) + INTERVAL 30 SECOND > (SELECT max(ts) FROM metric_samples) AS ongoing
FROM alert_history
GROUP BY alert, severity, job, instance, active_since
