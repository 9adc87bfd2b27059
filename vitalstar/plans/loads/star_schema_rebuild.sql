-- uses: winning_reports, reported_facilities
SELECT
    reported_facilities.region, annee, mois,
    count(*) AS nombre_formations,
    sum(deaths)::BIGINT AS deces_maternels,
    sum(deces_maternels_audites)::BIGINT AS deces_audites,
    sum(total_deces_neonatals)::BIGINT AS deces_neonatals,
    avg(couverture_cpn1_trimestre1) AS couverture_cpn1_moyenne
FROM (
    SELECT *, list_sum([UNPACK(greatest(COLUMNS('^deces_[^mn]'), 0))]) AS deaths
    FROM winning_reports
)
JOIN reported_facilities USING (formation_sanitaire)
GROUP BY ALL
