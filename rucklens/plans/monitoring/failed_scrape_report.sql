-- uses: page_lines
WITH bad AS (
    SELECT scrape_id, count(*) AS bad_lines, min(line_no) AS first_bad_line_no
    FROM page_lines WHERE metric = '' GROUP BY scrape_id
)
SELECT scrape_id, job, instance, scraped_at,
       if(body IS NULL, 'no_answer', 'invalid_page') AS cause,
       coalesce(bad_lines, 0) AS bad_lines,
       first_bad_line_no,
       string_split(body, chr(10))[first_bad_line_no] AS first_bad_line
FROM metric_scrapes LEFT JOIN bad USING (scrape_id)
WHERE body IS NULL OR first_bad_line_no IS NOT NULL
