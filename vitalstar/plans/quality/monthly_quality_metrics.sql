-- uses: report_quality_flags
SELECT
    date_trunc('month', ingestion_timestamp)::DATE AS arrival_month,
    count(*) AS reports,
    count(*) FILTER (is_complete) / count(*) AS completeness_ratio,
    count(*) FILTER (is_valid) / count(*) AS validity_ratio,
    count(*) FILTER (has_anomalies) AS anomalies
FROM raw_reports LEFT JOIN report_quality_flags USING (report_id)
GROUP BY 1
