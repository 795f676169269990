WITH shown AS (
    SELECT DISTINCT event_id, ad_id, user_id, episode_id, event_ts
    FROM extend_events
    WHERE event_type = 'ad_impression'
)
SELECT
    ad_id, podcast_id, count(*) AS impressions, count(DISTINCT user_id) AS reach,
    impressions / reach AS frequency,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM stg_user_events p
        WHERE p.event_type = 'play' AND p.user_id = s.user_id AND p.episode_id = s.episode_id
            AND p.event_ts BETWEEN s.event_ts - INTERVAL 30 MINUTES AND s.event_ts
    )) AS attributed_impressions
FROM shown s LEFT JOIN chosen_episodes USING (episode_id)
GROUP BY ad_id, podcast_id
