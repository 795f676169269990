WITH loads AS (
    SELECT (source_file_loaded_at AT TIME ZONE 'UTC')::DATE AS loaded_on FROM raw_event_files
),
daily AS (
    SELECT load_date::DATE AS load_date, count(loaded_on) AS raw_rows
    FROM (
        SELECT unnest(generate_series(min(loaded_on), max(loaded_on), INTERVAL 1 DAY)) AS load_date
        FROM loads
    )
    LEFT JOIN loads ON loaded_on = load_date
    GROUP BY ALL
)
SELECT
    *,
    if(count(*) OVER earlier = 14, avg(raw_rows) OVER earlier, NULL) AS baseline_mean,
    if(count(*) OVER earlier = 14, stddev_samp(raw_rows) OVER earlier, NULL) AS baseline_stddev,
    coalesce(abs(raw_rows - baseline_mean) > 3 * baseline_stddev, false) AS is_anomaly
FROM daily
WINDOW earlier AS (ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
