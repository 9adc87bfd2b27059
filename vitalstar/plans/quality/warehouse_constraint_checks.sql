WITH counted (table_name, check_name, rows_checked, violations) AS (
    SELECT
        'geo_dimension', unnest(['validity_ordered', 'coordinates_in_range']), count(*),
        unnest([
            count(*) FILTER (expiration_date < effective_date),
            count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180)
        ])
    FROM geo_dimension
    UNION ALL
    SELECT
        'time_dimension', unnest(['calendar_in_range', 'calendar_consistent', 'key_is_date']),
        count(*),
        unnest([
            count(*) FILTER (
                mois NOT BETWEEN 1 AND 12 OR trimestre NOT BETWEEN 1 AND 4 OR semestre NOT IN (1, 2)
            ),
            count(*) FILTER ([annee, mois, trimestre, semestre] <> [
                year(date_jour), month(date_jour), quarter(date_jour), (month(date_jour) + 5) // 6
            ]),
            count(*) FILTER (date_key::VARCHAR <> strftime(date_jour, '%Y%m%d'))
        ])
    FROM time_dimension
    UNION ALL
    SELECT
        'neonatal_facts', unnest(['keys_filled', 'total_not_negative', 'bands_not_negative']),
        count(*),
        unnest([
            count(*) FILTER (geo_key IS NULL OR date_key IS NULL),
            count(*) FILTER (deces_0_6_jours::BIGINT + deces_7_28_jours < 0),
            count(*) FILTER (least(deces_0_6_jours, deces_7_28_jours) < 0)
        ])
    FROM neonatal_facts
    UNION ALL
    SELECT
        'maternal_facts', unnest(['keys_filled', 'deaths_not_negative']), count(*),
        unnest([
            count(*) FILTER (geo_key IS NULL OR date_key IS NULL OR cause_key IS NULL),
            count(*) FILTER (nombre_deces < 0)
        ])
    FROM maternal_facts
    UNION ALL
    SELECT
        'indicator_facts',
        unnest(['keys_filled', 'coverage_is_percentage', 'completeness_is_percentage']), count(*),
        unnest([
            count(*) FILTER (geo_key IS NULL OR date_key IS NULL),
            count(*) FILTER (couverture_cpn1_trimestre1 NOT BETWEEN 0 AND 100),
            count(*) FILTER (completude_donnees NOT BETWEEN 0 AND 100)
        ])
    FROM indicator_facts
    UNION ALL
    SELECT
        'load_runs', unnest(['status_in_set', 'ends_after_start']), count(*),
        unnest([
            count(*) FILTER (run_status NOT IN ('running', 'success', 'failed', 'partial')),
            count(*) FILTER (end_time < start_time)
        ])
    FROM load_runs
)
SELECT *, violations = 0 AS check_passed FROM counted
