WITH verdicts AS (
    UNPIVOT (
        SELECT match_id,
               e.event_type IN ('carry', 'pass', 'ruck', 'offload', 'tackle', 'kick', 'lineout',
                                'scrum', 'penalty_won', 'penalty_conceded') AS event_type,
               e.outcome IN ('success', 'fail', 'turnover') AS outcome,
               e.outcome <> 'turnover' OR e.event_type IN ('carry', 'pass', 'ruck', 'kick')
                   AS turnover,
               e.gain_line = 0 OR (e.event_type = 'carry' AND e.gain_line IN (-1, 1)) AS gain_line,
               e.x_coord BETWEEN 0 AND 100 AS x_coord,
               e.y_coord BETWEEN 0 AND 68 AS y_coord,
               e.minute BETWEEN 1 AND 80 AS minute,
               e.half IN (1, 2) AS half,
               e.team_id IN (1, 2) AS team_id,
               e.phase_number >= 1 AS phase_number
        FROM match_events AS e
    ) ON COLUMNS(* EXCLUDE (match_id)) INTO NAME rule VALUE kept
), rules AS (
    SELECT unnest(['event_type', 'outcome', 'turnover', 'gain_line', 'x_coord', 'y_coord',
                   'minute', 'half', 'team_id', 'phase_number']) AS rule
)
SELECT rule, count(match_id) AS violations, count(DISTINCT match_id) AS matches_affected
FROM rules LEFT JOIN (SELECT * FROM verdicts WHERE NOT kept) USING (rule)
GROUP BY rule
