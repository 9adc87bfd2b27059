-- uses: located_deaths
SELECT
    region, district_sanitaire,
    sum(deaths)::BIGINT AS deces_maternels,
    coalesce(sum(deaths - audits) FILTER (deaths > audits), 0)::BIGINT AS deces_unaudited,
    count(DISTINCT formation_sanitaire) FILTER (deaths > audits) AS facilities_behind,
    min(date_jour) FILTER (deaths > audits) AS oldest_month
FROM (
    SELECT
        region, district_sanitaire, formation_sanitaire, date_jour,
        sum(nombre_deces) AS deaths, greatest(sum(deces_audites), 0) AS audits
    FROM located_deaths
    WHERE cause_key IS NOT NULL
    GROUP BY ALL
)
GROUP BY region, district_sanitaire
