-- uses: raw_cells
SELECT
    report_id, formation_sanitaire, periode, source_file, ingestion_timestamp,
    'batch_' || year(ingestion_timestamp) AS batch_id,
    (filled / 28)::DECIMAL(3, 2) AS data_quality_score
FROM raw_reports
JOIN (SELECT report_id, count(text) AS filled FROM raw_cells GROUP BY ALL) USING (report_id)
