WITH lines AS (
    SELECT scrape_id,
           generate_subscripts(string_split(body, chr(10)), 1)::INTEGER AS line_no,
           trim(unnest(string_split(body, chr(10))), ' ' || chr(9) || chr(13)) AS line
    FROM metric_scrapes
)
SELECT scrape_id, line_no,
       unnest(regexp_extract(
           line,
           '^([A-Za-z_:][\w:]*)'
           || '(?:\{((?:[A-Za-z_]\w*="(?:[^"\\]|\\.)*",)*'
           || '(?:[A-Za-z_]\w*="(?:[^"\\]|\\.)*")?)\})?'
           || ' +([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)(?: +(-?\d{1,13}))?$',
           ['metric', 'labels', 'reading', 'millis']
       ))
FROM lines
WHERE line <> '' AND NOT starts_with(line, '#')
