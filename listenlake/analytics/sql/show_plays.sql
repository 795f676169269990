SELECT DISTINCT podcast_id, user_id, event_id, event_ts::DATE AS event_date
FROM stg_user_events JOIN chosen_episodes USING (episode_id)
WHERE event_type = 'play' AND podcast_id IS NOT NULL
