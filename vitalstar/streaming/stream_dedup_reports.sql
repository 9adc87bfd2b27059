-- All but report_id, which may be that of any copy.
-- uses: accepted_reports
SELECT
    geo_id, periode_date, deces_maternels_total, total_deces_neonatals, taux_mortalite_neonatale,
    couverture_cpn1_trimestre1
FROM (
    SELECT DISTINCT geo_id, periode_date, COLUMNS('^(deces|nouveau|total|taux|couverture)')
    FROM accepted_reports
)
