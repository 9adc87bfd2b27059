-- What the daily load returns for workbooks that hold the rows of raw_reports.
-- uses: neonatal_fact_upsert, geo_dimension_load, time_dimension_load, resume_from_bronze
SELECT
    region, annee, mois,
    count(*) AS facts,
    count(*) FILTER (batch_id = 'run_2026-02-01') AS new_facts,
    sum(total_deces)::BIGINT AS deces_neonatals,
    sum(deces_communaute)::BIGINT AS deces_communaute,
    max(total_deces_neonatals) AS mart_deces_neonatals
FROM neonatal_fact_upsert
JOIN geo_dimension_load USING (formation_sanitaire)
JOIN time_dimension_load USING (date_key)
LEFT JOIN resume_from_bronze USING (region, annee, mois)
WHERE is_current
GROUP BY ALL
