-- uses: page_lines
WITH labelled AS (
    SELECT *,
           regexp_extract_all(labels, '(\w+)="((?:[^"\\]|\\.)*)"', 1) AS label_names,
           regexp_extract_all(labels, '(\w+)="((?:[^"\\]|\\.)*)"', 2) AS label_texts
    FROM page_lines
), pages AS (
    SELECT *,
           body IS NOT NULL AND scrape_id NOT IN (SELECT scrape_id FROM page_lines WHERE metric = '')
               AS good
    FROM metric_scrapes
)
SELECT scrape_id, 0 AS line_no, 'up' AS metric, job, instance, '' AS labels, scraped_at AS ts,
       good::DOUBLE AS value
FROM pages
UNION ALL
SELECT scrape_id, line_no, metric,
       coalesce(if(job = 'clickhouse', label_texts[list_position(label_names, 'job')], NULL), job),
       coalesce(if(job = 'clickhouse', label_texts[list_position(label_names, 'instance')], NULL),
                instance),
       labels,
       coalesce(to_timestamp(try_cast(millis AS BIGINT) / 1e3), scraped_at),
       try_cast(reading AS DOUBLE)
FROM pages JOIN labelled USING (scrape_id)
WHERE good
