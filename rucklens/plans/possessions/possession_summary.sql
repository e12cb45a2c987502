-- uses: phased_events
SELECT match_id, phase, team_id,
       count(*) AS events,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) FILTER (event_type = 'carry' AND gain_line = 1) AS gain_line_wins,
       CASE
           WHEN arg_max(outcome, seq_no) = 'turnover' THEN 'turnover'
           WHEN phase = max(phase) OVER (PARTITION BY match_id) THEN 'end_of_log'
           ELSE 'handover'
       END AS ended_by
FROM phased_events
GROUP BY match_id, phase, team_id
