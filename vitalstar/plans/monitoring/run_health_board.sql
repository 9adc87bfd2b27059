SELECT
    job_name,
    count(*) AS runs,
    count(*) FILTER (run_status = 'success') AS successes,
    count(*) FILTER (run_status = 'failed') AS failures,
    coalesce(sum(records_processed), 0)::BIGINT AS records_processed,
    count(*) FILTER (duration > 14400) AS sla_breaches,
    avg(duration) AS mean_seconds,
    median(duration) AS median_seconds,
    max(duration) AS max_seconds,
    last_success,
    count(*) FILTER (run_status = 'failed' AND coalesce(start_time > last_success, true))
        AS failures_since
FROM (
    SELECT
        *,
        if(end_time >= start_time, (epoch_us(end_time) - epoch_us(start_time)) / 1e6, NULL)
            AS duration,
        max(if(run_status = 'success', start_time, NULL)) OVER (PARTITION BY job_name)
            AS last_success
    FROM load_runs
)
GROUP BY job_name, last_success
