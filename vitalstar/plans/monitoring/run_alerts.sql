SELECT
    run_id, 'run_failed' AS alert, 'critical' AS severity, job_name,
    records_failed::BIGINT AS alert_value
FROM load_runs
WHERE run_status = 'failed'
UNION ALL
SELECT
    run_id, 'sla_exceeded', 'warning', job_name,
    (epoch_us(coalesce(end_time, TIMESTAMP '2026-02-01 02:00:00')) - epoch_us(start_time))
        // 1000000 AS duration
FROM load_runs
WHERE (end_time IS NOT NULL OR run_status = 'running') AND duration > 14400
UNION ALL
SELECT run_id, 'data_anomaly', 'warning', job_name, count(*)
FROM load_runs JOIN quality_checks USING (run_id)
WHERE NOT check_passed
GROUP BY run_id, job_name
