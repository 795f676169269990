SELECT *, event_ts::DATE AS event_date FROM distinct_events
