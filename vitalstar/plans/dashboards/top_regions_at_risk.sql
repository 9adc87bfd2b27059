-- uses: located_deaths
SELECT
    region,
    (row_number() OVER (ORDER BY risk DESC, region))::INT AS risk_rank,
    deces_maternels, deces_neonatals, facility_months, risk
FROM (
    SELECT
        region,
        sum(maternal)::BIGINT AS deces_maternels,
        sum(newborn)::BIGINT AS deces_neonatals,
        count(DISTINCT (geo_key, date_key)) AS facility_months,
        (deces_maternels + deces_neonatals) / facility_months AS risk
    FROM located_deaths
    GROUP BY region
)
QUALIFY risk_rank <= 10
