-- uses: clean_reports
WITH broken AS (
    SELECT
        report_id,
        '' IN (pays, region, province, district_sanitaire, commune, formation_sanitaire)
            AS places_filled,
        periode_date IS NULL AS period_filled,
        coalesce(annee NOT BETWEEN 2020 AND 2030, true) AS year_in_range,
        mois NOT BETWEEN 1 AND 12 OR trimestre NOT BETWEEN 1 AND 4 OR semestre NOT IN (1, 2)
            AS calendar_in_range,
        make_date(annee, mois, 1) <> periode_date OR trimestre <> (mois + 2) // 3
            OR semestre <> (trimestre + 1) // 2 AS calendar_consistent,
        pays <> 'Kéméranie' AS country_in_set,
        least(*COLUMNS('^(deces|nouveau)')) < 0 AS counters_not_negative,
        abs(nouveau_nes_decedes_0_6_jours + nouveau_nes_decedes_7_28_jours - total_deces_neonatals)
            >= 0.01 AS neonatal_total
    FROM clean_reports
), figures AS (
    SELECT [
        count(*),
        count(if(COLUMNS(* EXCLUDE (report_id)), 1, NULL)),
        min(if(COLUMNS(* EXCLUDE (report_id)), report_id, NULL))
    ]
    FROM broken
)
SELECT
    check_name, found[1] AS rows_checked, found[2] AS violations, found[2] = 0 AS check_passed,
    found[3] AS first_report_id
FROM figures UNPIVOT (found FOR check_name IN (COLUMNS(*)))
