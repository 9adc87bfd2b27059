SELECT
    check_id, run_id, check_name, job_name, run_status,
    (epoch_us(check_timestamp) - epoch_us(start_time)) // 1000000 AS seconds_after_start
FROM quality_checks JOIN load_runs USING (run_id)
WHERE NOT check_passed AND check_timestamp BETWEEN start_time AND start_time + INTERVAL 4 HOUR
