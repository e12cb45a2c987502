WITH observed AS (
    SELECT 'outcome' AS measure, event_type, outcome AS category, count(*) AS seen
    FROM match_events GROUP BY ALL
    UNION ALL
    SELECT 'gain_line', event_type, gain_line::VARCHAR, count(*)
    FROM match_events WHERE event_type = 'carry' GROUP BY ALL
), expected AS (
    SELECT measure, unnest(event_types) AS event_type, category, pct::DOUBLE AS expected_pct
    FROM (VALUES
        ('gain_line', ['carry'], '1', 55),
        ('gain_line', ['carry'], '0', 25),
        ('gain_line', ['carry'], '-1', 20),
        ('outcome', ['offload'], 'success', 72),
        ('outcome', ['offload'], 'fail', 28),
        ('outcome', ['tackle'], 'success', 84),
        ('outcome', ['tackle'], 'fail', 16),
        ('outcome', ['lineout', 'scrum'], 'success', 78),
        ('outcome', ['lineout', 'scrum'], 'fail', 22),
        ('outcome', ['carry', 'pass', 'ruck', 'kick'], 'success', 70),
        ('outcome', ['carry', 'pass', 'ruck', 'kick'], 'fail', 20),
        ('outcome', ['carry', 'pass', 'ruck', 'kick'], 'turnover', 10)
    ) AS shares(measure, event_types, category, pct)
)
SELECT measure, event_type, category,
       coalesce(seen, 0) AS events,
       coalesce(100 * seen / sum(seen) OVER (PARTITION BY measure, event_type), 0) AS observed_pct,
       expected_pct
FROM observed FULL JOIN expected USING (measure, event_type, category)
