-- uses: accepted_reports, winning_reports
SELECT
    coalesce(r.source_file, 'unknown') AS source_file,
    count(*) AS rows_received,
    count(*) - count(a.report_id) AS rows_rejected,
    count(a.report_id) - count(w.report_id) AS rows_superseded,
    count(w.report_id) AS rows_live,
    coalesce(sum(w.total_deces_neonatals), 0)::BIGINT AS live_deces_neonatals,
    min(r.ingestion_timestamp) AS first_ingested,
    max(r.ingestion_timestamp) AS last_ingested
FROM raw_reports AS r
LEFT JOIN accepted_reports AS a ON a.report_id = r.report_id
LEFT JOIN winning_reports AS w ON w.report_id = r.report_id
GROUP BY 1
