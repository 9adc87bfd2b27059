-- uses: located_deaths
SELECT
    depth::INT AS depth,
    if(depth >= 1, f.pays, NULL) AS pays,
    if(depth >= 2, f.region, NULL) AS region,
    if(depth >= 3, f.province, NULL) AS province,
    if(depth >= 4, f.district_sanitaire, NULL) AS district_sanitaire,
    if(depth >= 5, f.commune, NULL) AS commune,
    if(depth >= 6, f.formation_sanitaire, NULL) AS formation_sanitaire,
    sum(maternal)::BIGINT AS deces_maternels,
    sum(newborn)::BIGINT AS deces_neonatals,
    count(DISTINCT f.formation_sanitaire) AS facilities
FROM (SELECT *, unnest(range(7)) AS depth FROM located_deaths) AS f
GROUP BY 1, 2, 3, 4, 5, 6, 7
