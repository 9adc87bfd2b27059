-- uses: winning_reports
WITH stored AS (SELECT * FROM neonatal_facts JOIN geo_dimension USING (geo_key) WHERE is_current)
SELECT
    formation_sanitaire, date_key,
    CASE
        WHEN report_id IS NULL THEN 'only_stored'
        WHEN fait_id IS NULL THEN 'only_new'
        ELSE 'changed'
    END AS difference,
    deces_0_6_jours::BIGINT + deces_7_28_jours AS stored_deces,
    total_deces_neonatals::BIGINT AS new_deces,
    stored.taux_mortalite_neonatale AS stored_rate,
    winning_reports.taux_mortalite_neonatale AS new_rate
FROM stored FULL JOIN winning_reports USING (formation_sanitaire, date_key)
WHERE date_key IN (SELECT date_key FROM stored INTERSECT SELECT date_key FROM winning_reports)
    AND (
        deces_0_6_jours IS DISTINCT FROM nouveau_nes_decedes_0_6_jours
        OR deces_7_28_jours IS DISTINCT FROM nouveau_nes_decedes_7_28_jours
        OR deces_communaute IS DISTINCT FROM deces_neonatals_communaute
        OR stored_rate IS DISTINCT FROM new_rate
    )
