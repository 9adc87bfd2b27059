-- uses: located_deaths
SELECT
    region, province, facilities, latitude, longitude,
    coalesce(maternal, 0)::BIGINT AS deces_maternels,
    coalesce(newborn, 0)::BIGINT AS deces_neonatals,
    (deces_maternels + deces_neonatals) / nullif(facilities, 0) AS deces_per_facility
FROM (
    SELECT
        region, province,
        count(*) FILTER (is_current) AS facilities,
        avg(latitude) FILTER (is_current AND longitude IS NOT NULL) AS latitude,
        avg(longitude) FILTER (is_current AND latitude IS NOT NULL) AS longitude
    FROM geo_dimension
    GROUP BY region, province
)
LEFT JOIN (
    SELECT region, province, sum(maternal) AS maternal, sum(newborn) AS newborn
    FROM located_deaths
    GROUP BY ALL
) USING (region, province)
