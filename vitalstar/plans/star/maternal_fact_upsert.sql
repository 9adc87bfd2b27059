-- uses: winning_reports
WITH stored AS (SELECT * FROM maternal_facts JOIN geo_dimension USING (geo_key) WHERE is_current),
by_code AS (
    SELECT
        formation_sanitaire, date_key, substr(counter, 7) AS code_cause, nombre_deces,
        0 AS deces_communaute, 0 AS deces_audites,
        NULL::DECIMAL(10, 2) AS taux_mortalite, NULL::DECIMAL(5, 2) AS proportion_audites
    FROM winning_reports UNPIVOT (nombre_deces FOR counter IN (COLUMNS('^deces_[^mn]')))
    WHERE nombre_deces >= 0
    UNION ALL
    SELECT
        formation_sanitaire, date_key, 'TOTAL', 0, deces_maternels_communaute,
        deces_maternels_audites, taux_mortalite_maternelle,
        TRY_CAST(0.01 * sign(deces_maternels_audites) * (
            (20000 * abs(deces_maternels_audites::BIGINT) + deces_maternels_total)
            // nullif(2 * deces_maternels_total::BIGINT, 0)
        ) AS DECIMAL(5, 2))
    FROM winning_reports
),
offers AS (SELECT by_code.*, cause_key FROM by_code JOIN death_causes USING (code_cause))
SELECT
    formation_sanitaire, date_key, cause_key, nombre_deces, deces_communaute, deces_audites,
    taux_mortalite, proportion_audites, batch_id
FROM stored ANTI JOIN offers USING (formation_sanitaire, date_key, cause_key)
UNION ALL
SELECT
    formation_sanitaire, date_key, cause_key, o.nombre_deces, o.deces_communaute, o.deces_audites,
    o.taux_mortalite, o.proportion_audites,
    CASE WHEN fait_id IS NULL THEN 'run_2026-02-01' ELSE batch_id END
FROM offers AS o LEFT JOIN stored USING (formation_sanitaire, date_key, cause_key)
WHERE fait_id IS NOT NULL OR o.nombre_deces <> 0 OR o.deces_communaute <> 0 OR o.deces_audites <> 0
