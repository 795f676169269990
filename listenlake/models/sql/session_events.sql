SELECT event_id, user_id, event_ts, session_number, session_id, previous_ts, at_session_start
FROM events_in_sessions
