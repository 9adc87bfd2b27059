WITH variables (name) AS (
    SELECT unnest(['taux_audit_deces_maternels', 'couverture_cpn1_trimestre1',
        'proportion_deces_pour_100k', 'completude_donnees', 'taux_remplissage',
        'taux_mortalite_neonatale'])
), observed AS (
    SELECT *
    FROM (
        SELECT i.fait_id, COLUMNS('^(taux|couverture|proportion|completude)')::DOUBLE
        FROM indicator_facts AS i LEFT JOIN neonatal_facts USING (geo_key, date_key)
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (fait_id))))
), found AS (
    SELECT
        a.name AS variable_a, b.name AS variable_b, count(*) AS pairs,
        CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
            THEN corr(a.value, b.value) END AS correlation
    FROM observed AS a JOIN observed AS b USING (fait_id)
    GROUP BY 1, 2
)
SELECT a.name AS variable_a, b.name AS variable_b, coalesce(pairs, 0) AS observations, correlation
FROM variables AS a
JOIN variables AS b ON a.name < b.name
LEFT JOIN found ON found.variable_a = a.name AND found.variable_b = b.name
