-- uses: clean_reports
SELECT
    report_id, region, formation_sanitaire, periode_date,
    deces_maternels_total, total_deces_maternels_calcule,
    deces_maternels_total - total_deces_maternels_calcule AS difference
FROM clean_reports
WHERE abs(difference) >= 0.01
