-- uses: located_deaths
SELECT
    grouping(region, annee, mois, code_cause)::INT AS rolled_up,
    region, annee, mois, code_cause,
    sum(nombre_deces)::BIGINT AS nombre_deces,
    sum(deces_communaute)::BIGINT AS deces_communaute,
    sum(deces_audites)::BIGINT AS deces_audites,
    count(DISTINCT formation_sanitaire) AS facilities
FROM located_deaths JOIN death_causes USING (cause_key)
GROUP BY CUBE (region, annee, mois, code_cause)
HAVING count(*) > 0
