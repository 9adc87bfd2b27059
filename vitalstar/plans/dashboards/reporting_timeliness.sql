-- uses: accepted_reports, winning_reports
WITH earliest AS (
    SELECT *, ingestion_timestamp::DATE - last_day(periode_date) AS delay
    FROM accepted_reports
    WHERE periode_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY formation_sanitaire, periode_date ORDER BY ingestion_timestamp, report_id
    ) = 1
)
SELECT
    e.region, e.district_sanitaire, e.annee,
    count(*) AS facility_months,
    median(delay) AS median_delay,
    max(delay)::INT AS max_delay,
    count(*) FILTER (
        e.deces_maternels_total <> w.deces_maternels_total
        OR e.total_deces_neonatals <> w.total_deces_neonatals
    ) AS revised
FROM earliest AS e JOIN winning_reports AS w USING (formation_sanitaire, periode_date)
GROUP BY 1, 2, 3
