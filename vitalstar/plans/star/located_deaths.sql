-- Maternal and neonatal facts, one under the other, with their geography row and month.
SELECT *, coalesce(nombre_deces, 0) AS maternal, coalesce(both_bands, 0) AS newborn
FROM (
    SELECT * FROM maternal_facts
    UNION ALL BY NAME
    SELECT *, deces_0_6_jours::BIGINT + deces_7_28_jours AS both_bands FROM neonatal_facts
)
JOIN geo_dimension USING (geo_key)
JOIN time_dimension USING (date_key)
