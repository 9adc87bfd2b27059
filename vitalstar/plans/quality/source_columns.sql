-- The names of the source columns, also where there are no reports.
SELECT
    column_name,
    column_type = 'DOUBLE' AS holds_numbers,
    regexp_matches(column_name, '^(deces|nouveau)') AS holds_counts
FROM (DESCRIBE SELECT * EXCLUDE (report_id, source_file, ingestion_timestamp) FROM raw_reports)
