-- uses: samples_by_step
WITH in_range AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, step ORDER BY micros) AS previous
    FROM (
        SELECT *, if(metric LIKE '%Failed%', 300000000, 60000000) AS width
        FROM samples_by_step
        WHERE metric IN (
            'ClickHouseProfileEvents_Query',
            'ClickHouseProfileEvents_SelectQuery',
            'ClickHouseProfileEvents_InsertQuery',
            'ClickHouseProfileEvents_FailedQuery',
            'ClickHouseProfileEvents_FailedInsertQuery',
            'ClickHouseProfileEvents_ReadBufferFromFileDescriptorReadBytes',
            'ClickHouseProfileEvents_WriteBufferFromFileDescriptorWriteBytes'
        )
    )
    WHERE micros >= step - width
), ranges AS (
    SELECT metric, job, instance, step_ts, width,
           count(*) - 1 AS spacings,
           sum(if(value < previous, value, value - previous)) AS growth,
           arg_min(value, micros) AS opening,
           max(micros) - min(micros) AS span,
           min(micros) - (step - width) AS head,
           step - max(micros) AS tail
    FROM in_range
    GROUP BY metric, job, instance, step, step_ts, width
    HAVING count(*) >= 2
), gaps AS (
    SELECT *,
           if(head * spacings >= 1.1 * span, span / spacings / 2, head) AS start_gap,
           if(tail * spacings >= 1.1 * span, span / spacings / 2, tail) AS end_gap,
           if(growth > 0 AND opening >= 0, span * (opening / growth), NULL) AS cap
    FROM ranges
)
SELECT metric, job, instance, step_ts AS ts, width / 1e6 AS seconds,
       growth * ((span + least(start_gap, cap) + end_gap) / span) AS increase
FROM gaps
