-- All but fait_id and geo_key, whose new values are the job's choice.
-- uses: winning_reports
WITH stored AS (SELECT * FROM neonatal_facts JOIN geo_dimension USING (geo_key) WHERE is_current)
SELECT
    formation_sanitaire, date_key, deces_0_6_jours, deces_7_28_jours,
    deces_0_6_jours::BIGINT + deces_7_28_jours AS total_deces,
    deces_communaute, taux_mortalite_neonatale, created_at, batch_id
FROM stored ANTI JOIN winning_reports USING (formation_sanitaire, date_key)
UNION ALL
SELECT
    formation_sanitaire, date_key, nouveau_nes_decedes_0_6_jours, nouveau_nes_decedes_7_28_jours,
    total_deces_neonatals, deces_neonatals_communaute, winning_reports.taux_mortalite_neonatale,
    coalesce(created_at, TIMESTAMP '2026-02-01 02:00:00'),
    CASE WHEN fait_id IS NULL THEN 'run_2026-02-01' ELSE batch_id END
FROM winning_reports LEFT JOIN stored USING (formation_sanitaire, date_key)
