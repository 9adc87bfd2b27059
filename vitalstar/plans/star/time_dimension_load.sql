-- uses: accepted_reports
SELECT * FROM time_dimension
UNION ALL
SELECT DISTINCT
    date_key, periode_date, annee, trimestre, mois, week(periode_date)::INT, 1, semestre,
    rpad(monthname(periode_date), 9, ' '), true, false
FROM accepted_reports
WHERE date_key NOT IN (SELECT date_key FROM time_dimension)
