-- The deaths of each region and month, with the month as a running number.
-- uses: located_deaths
SELECT
    region, annee, mois, 12 * annee + mois AS month_no,
    sum(maternal)::BIGINT AS deces_maternels,
    sum(newborn)::BIGINT AS deces_neonatals,
    sum(maternal + newborn)::BIGINT AS deces
FROM located_deaths
GROUP BY ALL
