-- The monthly mart after the raw reports have been loaded.
-- uses: neonatal_fact_upsert, time_dimension_load
SELECT
    annee, mois, nom_mois, region,
    sum(nombre_deces)::BIGINT AS total_deces_maternels,
    sum(total_deces)::BIGINT AS total_deces_neonatals,
    avg(taux_mortalite) AS taux_mortalite_moyen,
    count(DISTINCT formation_sanitaire) AS nombre_formations
FROM maternal_facts
JOIN geo_dimension USING (geo_key)
JOIN time_dimension_load USING (date_key)
LEFT JOIN neonatal_fact_upsert USING (formation_sanitaire, date_key)
WHERE is_current
GROUP BY ALL
