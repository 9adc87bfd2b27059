WITH used (table_name, column_name, key_value) AS (
    SELECT 'neonatal_facts', 'geo_key', geo_key::VARCHAR FROM neonatal_facts
    UNION ALL SELECT 'neonatal_facts', 'date_key', date_key::VARCHAR FROM neonatal_facts
    UNION ALL SELECT 'maternal_facts', 'geo_key', geo_key::VARCHAR FROM maternal_facts
    UNION ALL SELECT 'maternal_facts', 'date_key', date_key::VARCHAR FROM maternal_facts
    UNION ALL SELECT 'maternal_facts', 'cause_key', cause_key::VARCHAR FROM maternal_facts
    UNION ALL SELECT 'indicator_facts', 'geo_key', geo_key::VARCHAR FROM indicator_facts
    UNION ALL SELECT 'indicator_facts', 'date_key', date_key::VARCHAR FROM indicator_facts
    UNION ALL SELECT 'quality_checks', 'run_id', run_id FROM quality_checks
), known (column_name, key_value) AS (
    SELECT 'geo_key', geo_key::VARCHAR FROM geo_dimension
    UNION ALL SELECT 'date_key', date_key::VARCHAR FROM time_dimension
    UNION ALL SELECT 'cause_key', cause_key::VARCHAR FROM death_causes
    UNION ALL SELECT 'run_id', run_id FROM load_runs
)
SELECT table_name, column_name, key_value, count(*) AS orphan_rows
FROM used ANTI JOIN known USING (column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
