SELECT
    d::DATE AS date_day, year(d)::INT AS "year", quarter(d)::INT AS "quarter",
    month(d)::INT AS "month", day(d)::INT AS day_of_month, week(d)::INT AS iso_week,
    isodow(d)::INT AS iso_weekday, isodow(d) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY)) AS d
    FROM distinct_events
)
