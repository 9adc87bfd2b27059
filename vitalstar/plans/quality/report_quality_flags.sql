-- uses: clean_reports
WITH counters AS (
    SELECT
        report_id, value,
        abs(value - avg(value) OVER counter) > 5 * stddev_samp(value) OVER counter
            AND min(value) OVER counter < max(value) OVER counter AS extreme
    FROM clean_reports UNPIVOT (value FOR column_name IN (COLUMNS('^(deces|nouveau)')))
    WINDOW counter AS (PARTITION BY column_name)
), per_report AS (
    SELECT report_id, min(value) AS lowest, bool_or(extreme) AS extreme FROM counters GROUP BY ALL
)
SELECT
    report_id,
    periode_date IS NOT NULL
        AND '' NOT IN (pays, region, province, district_sanitaire, commune, formation_sanitaire)
        AS is_complete,
    lowest >= 0 AND coalesce(annee BETWEEN 2020 AND 2030, true) AS is_valid,
    coalesce(extreme, false) AS has_anomalies
FROM clean_reports JOIN per_report USING (report_id)
