SELECT match_id, event_id, event_time, event_type,
       is_set_piece AS logged_flag,
       derived AS is_set_piece,
       derived <> logged_flag AS differs
FROM (SELECT *, (event_type IN ('lineout', 'scrum'))::SMALLINT AS derived FROM match_events)
