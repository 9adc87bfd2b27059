-- uses: facility_identity_groups, located_deaths
WITH described AS (
    SELECT
        group_key, formation_sanitaire, region,
        count(DISTINCT formation_sanitaire) OVER (PARTITION BY group_key) AS "names"
    FROM geo_dimension JOIN facility_identity_groups USING (geo_key)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY group_key ORDER BY is_current DESC, effective_date DESC, geo_key
    )
), totals AS (
    SELECT
        group_key,
        sum(maternal)::BIGINT AS deces_maternels,
        sum(newborn)::BIGINT AS deces_neonatals,
        count(DISTINCT date_key) AS months_reported,
        min(date_jour) AS first_month,
        max(date_jour) AS last_month
    FROM located_deaths JOIN facility_identity_groups USING (geo_key)
    GROUP BY group_key
)
SELECT * FROM described JOIN totals USING (group_key)
