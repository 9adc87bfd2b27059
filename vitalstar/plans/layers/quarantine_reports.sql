-- uses: rounded_reports
SELECT
    raw.report_id,
    coalesce(reason, 'missing_place') AS reason,
    raw.formation_sanitaire, raw.periode, raw.source_file
FROM raw_reports AS raw LEFT JOIN rounded_reports AS rounded USING (report_id)
WHERE rounded.report_id IS NULL OR rounded.reason IS NOT NULL
