-- uses: located_deaths
SELECT
    region, province,
    if(mois BETWEEN 6 AND 9, 'Saison des pluies', 'Saison sèche') AS saison,
    count(*) AS facts,
    sum(newborn)::BIGINT AS deces_neonatals,
    avg(newborn) AS deces_per_fact,
    avg(newborn) / nullif(max(all_year), 0) AS seasonal_index
FROM (
    SELECT *, avg(newborn) OVER (PARTITION BY region, province) AS all_year
    FROM located_deaths
    WHERE both_bands IS NOT NULL
)
GROUP BY ALL
