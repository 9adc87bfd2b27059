-- uses: located_deaths
WITH ranked AS (
    SELECT
        annee, region,
        sum(maternal)::BIGINT AS deces_maternels,
        sum(newborn)::BIGINT AS deces_neonatals,
        100 * sum(maternal + newborn)
            / nullif(sum(sum(maternal + newborn)) OVER (PARTITION BY annee), 0) AS share_pct,
        (rank() OVER (PARTITION BY annee ORDER BY sum(maternal + newborn) DESC))::INT AS region_rank
    FROM located_deaths
    GROUP BY annee, region
)
SELECT this.*, past.region_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS past ON past.region = this.region AND past.annee = this.annee - 1
