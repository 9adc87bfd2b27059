SELECT
    strftime(date_jour, '%Y%m%d')::BIGINT AS date_key,
    date_jour,
    week(date_jour)::INT AS semaine,
    ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(date_jour)]
        AS nom_jour_semaine,
    day(date_jour) = 1 AS est_debut_mois,
    day(date_jour + 1) = 1 AS est_fin_mois,
    date_jour IN (SELECT holiday_date FROM public_holidays) AS est_jour_ferie,
    if(month(date_jour) BETWEEN 6 AND 9, 'Saison des pluies', 'Saison sèche') AS saison,
    (SELECT count(*) FROM raw_reports WHERE ingestion_timestamp::DATE = date_jour)
        AS reports_received
FROM (
    SELECT range::DATE AS date_jour FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
)
