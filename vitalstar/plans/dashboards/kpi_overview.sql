-- uses: located_deaths
SELECT
    annee,
    sum(maternal)::BIGINT AS deces_maternels,
    sum(newborn)::BIGINT AS deces_neonatals,
    sum(deces_communaute)::BIGINT AS deces_communaute,
    coalesce(sum(deces_audites), 0)::BIGINT AS deces_audites,
    count(DISTINCT formation_sanitaire) AS facilities,
    100 * sum(deces_audites) / nullif(sum(maternal), 0) AS taux_audit,
    avg(taux_mortalite) AS taux_maternel_moyen,
    avg(taux_mortalite_neonatale) AS taux_neonatal_moyen
FROM located_deaths
GROUP BY annee
