SELECT * EXCLUDE (events) FROM counted_sessions
