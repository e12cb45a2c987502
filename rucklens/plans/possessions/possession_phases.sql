-- uses: phased_events
SELECT match_id, seq_no, event_id, event_time, team_id, outcome, phase FROM phased_events
