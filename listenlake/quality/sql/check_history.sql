-- The 24 checks, over the raw rows loaded before the first day of four months.
SELECT
    *,
    failures - lag(failures) OVER (PARTITION BY model, column_name, check_name ORDER BY run_date)
        AS failures_change
FROM check_runs
WHERE isfinite(run_date)
