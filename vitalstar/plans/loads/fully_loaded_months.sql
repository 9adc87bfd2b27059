-- The star after a load that follows moves, with raw_reports standing for the workbooks' lines.
-- uses: geo_dimension_scd2, time_dimension_load, neonatal_fact_upsert, maternal_fact_upsert
-- uses: indicator_fact_upsert
WITH today AS (SELECT * FROM geo_dimension_scd2 WHERE is_current),
moved AS (
    SELECT geo_key, formation_sanitaire FROM geo_dimension
    ANTI JOIN today USING (formation_sanitaire, version_no) WHERE is_current
), stored AS (
    SELECT * FROM (
        FROM neonatal_facts
        UNION ALL BY NAME FROM maternal_facts
        UNION ALL BY NAME FROM indicator_facts
    ) JOIN geo_dimension USING (geo_key)
), left_behind AS (
    SELECT * FROM stored ANTI JOIN winning_reports USING (formation_sanitaire, date_key)
    WHERE NOT is_current OR geo_key IN (SELECT geo_key FROM moved)
), offered_causes AS (
    SELECT formation_sanitaire, date_key, cause_key
    FROM winning_reports UNPIVOT (deaths FOR counter IN (COLUMNS('^deces_([^mn]|maternels_t)')))
    JOIN death_causes ON code_cause = replace(substr(counter, 7), 'maternels_total', 'TOTAL')
    WHERE deaths >= 0
), merged AS (
    -- A new version meets no stored fact, so it gets only what would be inserted.
    SELECT * FROM (FROM neonatal_fact_upsert UNION ALL BY NAME FROM indicator_fact_upsert)
    WHERE formation_sanitaire NOT IN (SELECT formation_sanitaire FROM moved)
        OR (formation_sanitaire, date_key) IN (
            SELECT (formation_sanitaire, date_key) FROM winning_reports
        )
    UNION ALL BY NAME
    SELECT * FROM maternal_fact_upsert
    WHERE formation_sanitaire NOT IN (SELECT formation_sanitaire FROM moved)
        OR [nombre_deces, deces_communaute, deces_audites] <> [0, 0, 0]
        AND (formation_sanitaire, date_key, cause_key) IN (
            SELECT (formation_sanitaire, date_key, cause_key) FROM offered_causes
        )
), final AS (
    SELECT merged.*, region, nombre_deces AS in_mart
    FROM merged JOIN today USING (formation_sanitaire)
    UNION ALL BY NAME
    FROM left_behind
)
SELECT
    region, annee, mois,
    count(DISTINCT formation_sanitaire) AS facilities,
    count(DISTINCT moved.geo_key) AS moved_facilities,
    coalesce(sum(nombre_deces), 0)::BIGINT AS deces_maternels,
    coalesce(sum(deces_audites), 0)::BIGINT AS deces_audites,
    coalesce(sum(deces_0_6_jours::BIGINT + deces_7_28_jours), 0)::BIGINT AS deces_neonatals,
    avg(completude_donnees::DOUBLE) AS completude_moyenne,
    sum(in_mart)::BIGINT AS mart_deces_maternels
FROM final JOIN time_dimension_load USING (date_key) LEFT JOIN moved USING (formation_sanitaire)
GROUP BY region, annee, mois
