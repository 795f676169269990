SELECT
    *,
    sum(new_listeners) OVER (PARTITION BY episode_id ORDER BY days_since_release)::BIGINT
        AS cumulative_listeners,
    cumulative_listeners / sum(new_listeners) OVER (PARTITION BY episode_id) AS audience_share
FROM (
    SELECT
        episode_id, (first_play_ts::DATE - release_date)::INT AS days_since_release,
        count(*) AS new_listeners
    FROM episode_engagement JOIN chosen_episodes USING (episode_id)
    WHERE release_date IS NOT NULL
    GROUP BY ALL
)
