-- uses: located_deaths
SELECT
    annee, mois, nom_mois, region,
    sum(maternal)::BIGINT AS total_deces_maternels,
    sum(newborn)::BIGINT AS total_deces_neonatals,
    avg(taux_mortalite) AS taux_mortalite_moyen,
    count(DISTINCT formation_sanitaire) AS nombre_formations
FROM located_deaths
WHERE is_current
GROUP BY ALL
