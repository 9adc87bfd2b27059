-- Cleaned reports in silver's types, with the reason why a report does not fit them, if any.
-- uses: clean_reports
WITH rounded AS (
    SELECT
        report_id, pays, region, province, district_sanitaire, commune, formation_sanitaire, geo_id,
        periode_date, annee, trimestre, mois, semestre,
        TRY_CAST(round(COLUMNS('^(deces|nouveau)')) AS INT),
        TRY_CAST(
            round(nouveau_nes_decedes_0_6_jours) + round(nouveau_nes_decedes_7_28_jours) AS INT
        ) AS total_deces_neonatals,
        TRY_CAST(proportion_deces_maternels_pour_100k::VARCHAR AS DECIMAL(10, 2))
            AS taux_mortalite_maternelle,
        TRY_CAST(proportion_deces_maternels_audites::VARCHAR AS DECIMAL(5, 2))
            AS taux_audit_deces_maternels,
        TRY_CAST(proportion_deces_neonatal_naissances_vivantes::VARCHAR AS DECIMAL(10, 2))
            AS taux_mortalite_neonatale,
        TRY_CAST(proportion_femmes_cpn1_trimestre1::VARCHAR AS DECIMAL(5, 2))
            AS couverture_cpn1_trimestre1,
        proportion_femmes_cpn1_trimestre1 IS NOT NULL AS states_coverage
    FROM clean_reports
)
SELECT
    * EXCLUDE (states_coverage, figures),
    CASE
        WHEN periode_date IS NULL THEN 'bad_period'
        WHEN greatest(length(pays), length(region), length(province)) > 100
            OR greatest(length(district_sanitaire), length(commune)) > 150
            OR length(formation_sanitaire) > 200 THEN 'too_long'
        WHEN list_count(figures) < len(figures)
            OR (states_coverage AND couverture_cpn1_trimestre1 IS NULL) THEN 'overflow'
        WHEN deces_maternels_total < 0 OR total_deces_neonatals < 0 THEN 'negative_total'
    END AS reason
FROM (SELECT *, [*COLUMNS('^(deces|nouveau|total|taux)')] AS figures FROM rounded)
