-- uses: located_deaths
SELECT
    region, province, annee,
    by_month[1] AS m01, by_month[2] AS m02, by_month[3] AS m03, by_month[4] AS m04,
    by_month[5] AS m05, by_month[6] AS m06, by_month[7] AS m07, by_month[8] AS m08,
    by_month[9] AS m09, by_month[10] AS m10, by_month[11] AS m11, by_month[12] AS m12,
    year_total
FROM (
    SELECT
        region, province, annee,
        map_from_entries(list((mois, deaths))) AS by_month, sum(deaths)::BIGINT AS year_total
    FROM (
        SELECT region, province, annee, mois, sum(maternal + newborn)::BIGINT AS deaths
        FROM located_deaths
        GROUP BY ALL
    )
    GROUP BY ALL
)
