SELECT * EXCLUDE (run_date) FROM check_runs WHERE NOT isfinite(run_date)
