-- uses: clean_reports
WITH cleaned AS (SELECT * EXCLUDE (report_id) FROM clean_reports),
overall AS (
    SELECT
        (SELECT count(*) FROM raw_reports)::DOUBLE AS original_rows,
        count(*)::DOUBLE AS final_rows,
        ((SELECT count(*) FROM raw_reports) - count(*))::DOUBLE AS rows_removed,
        36::DOUBLE AS "columns",
        (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)))::DOUBLE AS duplicates
    FROM cleaned
),
missing AS (SELECT 100 * avg((COLUMNS(*) IS NULL)::INT) FROM cleaned),
negative AS (
    SELECT coalesce(sum((COLUMNS('deces|nouveau|annee|mois|mestre') < 0)::INT), 0)::DOUBLE
    FROM cleaned
)
SELECT metric, '*' AS column_name, metric_value
FROM overall UNPIVOT (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'missing_values_pct', column_name, metric_value
FROM missing UNPIVOT INCLUDE NULLS (metric_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'negative_values', column_name, metric_value
FROM negative UNPIVOT (metric_value FOR column_name IN (COLUMNS(*)))
