-- uses: winning_reports
SELECT
    formation_sanitaire, periode_date, report_id, ingestion_timestamp, region, district_sanitaire,
    deces_maternels_total, total_deces_neonatals, versions
FROM winning_reports
