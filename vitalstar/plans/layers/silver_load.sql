-- uses: accepted_reports
SELECT
    * EXCLUDE (source_file, ingestion_timestamp, date_key),
    TIMESTAMP '2026-02-01 02:00:00' AS processed_timestamp,
    '1.0.0' AS processing_version
FROM accepted_reports
