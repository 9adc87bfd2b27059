-- uses: winning_reports, raw_cells
WITH stored AS (SELECT * FROM indicator_facts JOIN geo_dimension USING (geo_key) WHERE is_current),
cells AS (
    SELECT report_id, count(text) AS filled, count(number) FILTER (is_counter) AS numbers
    FROM raw_cells GROUP BY ALL
)
SELECT
    formation_sanitaire, date_key, taux_audit_deces_maternels, couverture_cpn1_trimestre1,
    proportion_deces_pour_100k, completude_donnees, taux_remplissage, nombre_formations_reportant,
    batch_id
FROM stored ANTI JOIN winning_reports USING (formation_sanitaire, date_key)
UNION ALL
SELECT
    formation_sanitaire, date_key, w.taux_audit_deces_maternels, w.couverture_cpn1_trimestre1,
    w.taux_mortalite_maternelle, (100 * filled / 28)::DECIMAL(5, 2),
    (100 * numbers / 16)::DECIMAL(5, 2), competing_places::INT,
    CASE WHEN fait_id IS NULL THEN 'run_2026-02-01' ELSE batch_id END
FROM winning_reports AS w
JOIN cells USING (report_id)
LEFT JOIN stored USING (formation_sanitaire, date_key)
