-- uses: period_dates
SELECT
    periode, count(*) AS reports, min(ingestion_timestamp) AS first_seen,
    periode_date, last_day(periode_date) AS month_end, annee, mois, trimestre, semestre
FROM raw_reports JOIN period_dates USING (periode)
GROUP BY ALL
