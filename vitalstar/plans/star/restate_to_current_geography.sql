-- uses: located_deaths
SELECT
    annee,
    f.region AS region_then,
    coalesce(today.region, f.region) AS region_now,
    count(*) AS facts,
    count(DISTINCT f.formation_sanitaire) AS facilities,
    sum(newborn)::BIGINT AS deces_neonatals
FROM located_deaths AS f
LEFT JOIN geo_dimension AS today
    ON today.formation_sanitaire = f.formation_sanitaire AND today.is_current
WHERE both_bands IS NOT NULL
GROUP BY ALL
