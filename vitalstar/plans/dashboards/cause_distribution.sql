-- uses: located_deaths
SELECT
    *,
    100 * deces / nullif(sum(deces) OVER (PARTITION BY region), 0) AS share_pct,
    100 * sum(deces) OVER (PARTITION BY code_cause) / nullif(sum(deces) OVER (), 0)
        AS national_share_pct
FROM (
    SELECT region, code_cause, nom_cause, categorie, sum(nombre_deces)::BIGINT AS deces
    FROM located_deaths JOIN death_causes USING (cause_key)
    WHERE code_cause <> 'TOTAL'
    GROUP BY ALL
)
