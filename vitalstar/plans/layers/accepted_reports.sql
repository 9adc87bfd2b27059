-- The silver rows with their lineage.
-- uses: rounded_reports
SELECT
    rounded_reports.* EXCLUDE (reason),
    source_file,
    ingestion_timestamp,
    strftime(periode_date, '%Y%m%d')::BIGINT AS date_key
FROM rounded_reports JOIN raw_reports USING (report_id)
WHERE reason IS NULL
