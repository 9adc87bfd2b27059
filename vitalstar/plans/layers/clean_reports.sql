-- uses: period_dates
WITH typed AS (
    SELECT
        report_id,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(trim(regexp_replace(
                COLUMNS('^(pays|region|province|district|commune|formation)'),
                '[\t-\r\x85\pZ]+', ' ', 'g'
            )), '\pL+|\PL+'),
            lambda run: upper(run[1]) || lower(run[2:])
        ), ''), ''),
        periode,
        TRY_CAST(regexp_extract(
            COLUMNS('^(deces|nouveau)'),
            '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1
        ) AS DOUBLE),
        COLUMNS('^proportion')
    FROM raw_reports
    WHERE COLUMNS('^(pays|region|province|district|commune|formation)') IS NOT NULL
), filled AS (
    SELECT
        report_id, pays, region, province, district_sanitaire,
        commune_arrondissement AS commune, formation_sanitaire, periode,
        CASE WHEN isfinite(COLUMNS('deces|nouveau')) THEN COLUMNS('deces|nouveau') ELSE 0 END,
        CASE WHEN isfinite(COLUMNS('cpn1')) THEN COLUMNS('cpn1') END
    FROM typed
)
SELECT
    filled.*,
    periode_date, annee, mois, trimestre, semestre,
    lower(replace(
        concat_ws('_', pays, region, province, district_sanitaire, commune, formation_sanitaire),
        ' ', '_'
    )) AS geo_id,
    deces_autres_complications + deces_complications_avortements
        + deces_disproportion_foeto_pelvienne + deces_eclampsie + deces_geu + deces_hemorragie
        + deces_infections + deces_presentation_vicieuse + deces_rupture_uterine
        + deces_retention_placentaire AS total_deces_maternels_calcule,
    nouveau_nes_decedes_0_6_jours + nouveau_nes_decedes_7_28_jours AS total_deces_neonatals
FROM filled LEFT JOIN period_dates USING (periode)
