WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY podcast_id) AS size
    FROM (SELECT DISTINCT podcast_id, user_id FROM show_plays)
)
SELECT
    a.podcast_id AS podcast_a, b.podcast_id AS podcast_b, count(*) AS shared_listeners,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.podcast_id < b.podcast_id
GROUP BY a.podcast_id, b.podcast_id, a.size, b.size
HAVING shared_listeners >= 5 AND jaccard >= 0.2
