-- uses: clean_reports
SELECT
    region, annee,
    count(*) AS reports,
    sum(deces_maternels_total) AS deces_maternels,
    sum(total_deces_neonatals) AS deces_neonatals
FROM clean_reports
WHERE annee IS NOT NULL
GROUP BY ALL
