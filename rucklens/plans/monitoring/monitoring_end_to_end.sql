-- uses: scrape_ingest
-- The labels ride in the instance, after a line feed, so that the other definitions apply.
WITH listed AS (
    SELECT stored.*, page.job = 'clickhouse' AS relayed,
           regexp_extract_all(labels, '(\w+)="(?:[^"\\]|\\.)*"') AS pairs,
           regexp_extract_all(labels, '(\w+)="(?:[^"\\]|\\.)*"', 1) AS label_names
    FROM scrape_ingest AS stored JOIN metric_scrapes AS page USING (scrape_id)
), metric_samples AS (
    SELECT metric, job, ts, value,
           instance || chr(10) || coalesce(array_to_string(list_sort(list_filter(
               pairs,
               lambda pair, n: NOT (relayed AND label_names[n] IN ('job', 'instance')
                                    AND list_position(label_names, label_names[n]) = n)
           )), ','), '') AS instance
    FROM listed
), queue AS (
    SELECT * FROM (${gauge_steps}) WHERE metric = 'relay_queue_length'
), backlog AS (
    SELECT *, epoch(ts) - 30 * row_number() OVER (PARTITION BY job, instance ORDER BY ts) AS run
    FROM queue WHERE value > 20 AND epoch_us(ts) % 30000000 = 0
), panels AS (
    SELECT * FROM (${monitoring_dashboard})
    UNION ALL
    SELECT 'relay_queue', * FROM queue
    WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 1 HOUR
), alerts AS (
    SELECT * FROM (${alert_history})
    UNION ALL
    SELECT 'RelayBacklog', 'warning', job, instance, ts, value,
           min(ts) OVER (PARTITION BY job, instance, run) AS since,
           if(epoch(ts) - epoch(since) >= 300, 'firing', 'pending')
    FROM backlog
), rules(alert, metric, summary, description) AS (
    VALUES ('ClickHouseDown', 'up', '{instance} does not answer',
            'Every scrape of this database server has failed for a minute.'),
           ('ClickHouseHighMemory', 'ClickHouseMetrics_MemoryTracking',
            '{instance} is short of memory',
            'Its memory use has stayed over the warning level for five minutes.'),
           ('ClickHouseFailedQueries', 'ClickHouseProfileEvents_FailedQuery',
            'Queries fail on {instance}',
            'At least one query ended in an error during the past five minutes.'),
           ('RelayBacklog', 'relay_queue_length', '{instance} is falling behind',
            'Its relay queue has held over 20 entries for five minutes.')
), shown AS (
    SELECT 'panel' AS kind, * RENAME (panel AS name) FROM panels
    UNION ALL BY NAME
    SELECT 'alert' AS kind, alerts.alert AS name, * FROM alerts JOIN rules USING (alert)
)
SELECT kind, name, metric, job, split_part(shown.instance, chr(10), 1) AS instance,
       split_part(shown.instance, chr(10), 2) AS labels, ts, value, severity, state, active_since,
       replace(summary, '{instance}', split_part(shown.instance, chr(10), 1)) AS summary, description
FROM shown
