-- uses: report_contents
SELECT
    min(report_id) AS first_report_id,
    max(report_id) AS last_report_id,
    min(formation_sanitaire) AS formation_sanitaire,
    count(*) AS copies,
    count(DISTINCT source_file) AS source_files
FROM raw_reports JOIN report_contents USING (report_id)
GROUP BY content
HAVING count(*) > 1
