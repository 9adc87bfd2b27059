-- uses: raw_cells, period_dates
SELECT
    date_trunc('hour', ingestion_timestamp) AS hour_start,
    count(*) AS reports,
    count(*) - count(periode_date) AS bad_periods,
    sum(filled) / (28 * count(*)) AS completeness_ratio,
    count(pays || region || province || district_sanitaire || commune_arrondissement
        || formation_sanitaire) / count(*) AS validity_ratio
FROM raw_reports
JOIN (SELECT report_id, count(text) AS filled FROM raw_cells GROUP BY ALL) USING (report_id)
LEFT JOIN period_dates USING (periode)
GROUP BY 1
