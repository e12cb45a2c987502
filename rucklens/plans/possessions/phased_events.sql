SELECT *,
       1 + count(*) FILTER (changes_hands) OVER (PARTITION BY match_id ORDER BY seq_no) AS phase
FROM (
    SELECT *,
           row_number() OVER play AS seq_no,
           lag(outcome) OVER play = 'turnover' OR lag(team_id) OVER play <> team_id AS changes_hands
    FROM match_events
    WINDOW play AS (
        PARTITION BY match_id
        ORDER BY event_time, event_id, team_id, outcome, event_type, gain_line
    )
)
