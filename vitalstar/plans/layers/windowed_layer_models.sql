-- uses: winning_reports
SELECT
    region, province, district_sanitaire, annee, trimestre,
    count(*) AS reports,
    count(DISTINCT formation_sanitaire) AS facilities,
    sum(deces_maternels_total)::BIGINT AS deces_maternels,
    sum(deces_maternels_audites)::BIGINT AS deces_audites,
    sum(total_deces_neonatals)::BIGINT AS deces_neonatals
FROM winning_reports
WHERE periode_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
GROUP BY ALL
