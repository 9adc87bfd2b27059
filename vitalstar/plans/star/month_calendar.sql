-- uses: accepted_reports
SELECT
    periode_date,
    ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre',
        'Octobre', 'Novembre', 'Décembre'][month(periode_date)] || ' ' || year(periode_date)
        AS periode,
    last_day(periode_date) AS month_end,
    year(periode_date)::INT AS annee,
    month(periode_date)::INT AS mois,
    quarter(periode_date)::INT AS trimestre,
    if(month(periode_date) <= 6, 1, 2) AS semestre,
    if(month(periode_date) BETWEEN 6 AND 9, 'Saison des pluies', 'Saison sèche') AS saison,
    count(report_id) AS reports,
    count(DISTINCT formation_sanitaire) AS facilities,
    max(ingestion_timestamp) AS last_received
FROM (
    SELECT range::DATE AS periode_date
    FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)
)
LEFT JOIN accepted_reports USING (periode_date)
GROUP BY periode_date
