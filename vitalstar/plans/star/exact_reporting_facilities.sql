-- The exact numbers that the sketches of reporting facilities estimate.
-- uses: located_deaths
SELECT
    CASE grouping(region, annee, mois)
        WHEN 0 THEN 'region_month' WHEN 1 THEN 'region_year' WHEN 5 THEN 'year' ELSE 'all'
    END AS level_name,
    region, annee, mois,
    count(*) AS facts,
    count(DISTINCT formation_sanitaire) AS facilities
FROM located_deaths
WHERE both_bands IS NOT NULL
GROUP BY GROUPING SETS ((region, annee, mois), (region, annee), (annee), ())
HAVING count(*) > 0
