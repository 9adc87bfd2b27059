WITH stored (table_name, first_column, cells) AS (
    SELECT 'geo_dimension', geo_key, [UNPACK(COLUMNS(*)::VARCHAR)] FROM geo_dimension
    UNION ALL SELECT 'time_dimension', date_key, [UNPACK(COLUMNS(*)::VARCHAR)] FROM time_dimension
    UNION ALL SELECT 'death_causes', cause_key, [UNPACK(COLUMNS(*)::VARCHAR)] FROM death_causes
    UNION ALL SELECT 'neonatal_facts', fait_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM neonatal_facts
    UNION ALL SELECT 'maternal_facts', fait_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM maternal_facts
    UNION ALL SELECT 'indicator_facts', fait_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM indicator_facts
)
SELECT
    table_name,
    count(cells) AS row_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    min(first_column) AS min_key,
    max(first_column) AS max_key,
    0::BIGINT AS rows_lost,
    0::BIGINT AS rows_gained
FROM unnest(['geo_dimension', 'time_dimension', 'death_causes', 'neonatal_facts', 'maternal_facts',
    'indicator_facts']) AS names (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
