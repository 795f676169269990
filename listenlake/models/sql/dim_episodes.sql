SELECT *
FROM stg_episodes
    AS shown ("Episode ID", "Podcast ID", "Title", "Release Date", "Duration (seconds)")
