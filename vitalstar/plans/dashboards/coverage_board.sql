SELECT
    region, annee, mois,
    count(is_report) AS reports,
    coalesce(sum(nombre_deces), 0)::BIGINT AS deces_maternels,
    coalesce(sum(deces_audites), 0)::BIGINT AS deces_audites,
    avg(completude_donnees) AS completude_moyenne,
    avg(taux_remplissage) AS remplissage_moyen,
    avg(couverture_cpn1_trimestre1) AS couverture_cpn1_moyenne,
    100 * sum(deces_audites) / nullif(sum(nombre_deces), 0) AS couverture_audit
FROM (
    SELECT *, true AS is_report FROM indicator_facts UNION ALL BY NAME SELECT * FROM maternal_facts
)
JOIN geo_dimension USING (geo_key)
JOIN time_dimension USING (date_key)
GROUP BY region, annee, mois
