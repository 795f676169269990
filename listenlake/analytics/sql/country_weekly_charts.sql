WITH audiences AS (
    SELECT
        date_trunc('week', event_ts)::DATE AS week_start, country, episode_id,
        count(DISTINCT user_id) AS listeners
    FROM star_join
    WHERE event_type = 'play' AND country IS NOT NULL
    GROUP BY ALL
),
charts AS (
    SELECT
        week_start, country,
        row_number() OVER (
            PARTITION BY week_start, country ORDER BY listeners DESC, episode_id
        )::INT AS rank,
        episode_id, listeners
    FROM audiences
    QUALIFY rank <= 10
)
SELECT c.*, p.rank AS previous_rank
FROM charts c
LEFT JOIN charts p
    ON p.country = c.country AND p.episode_id = c.episode_id AND p.week_start = c.week_start - 7
