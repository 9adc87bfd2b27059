-- Every source cell of every raw report, as text, with its value where it is a finite number.
SELECT
    report_id,
    column_name,
    column_name LIKE 'proportion%' AS is_proportion,
    regexp_matches(column_name, '^(deces|nouveau)') AS is_counter,
    CASE WHEN NOT (is_proportion AND cell LIKE '%nan') THEN cell END AS text,
    CASE WHEN isfinite(spelled) THEN spelled END AS number
FROM (
    SELECT
        *,
        TRY_CAST(regexp_extract(
            cell, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1
        ) AS DOUBLE) AS spelled
    FROM (
        SELECT report_id, COLUMNS(* EXCLUDE (report_id, source_file, ingestion_timestamp))::VARCHAR
        FROM raw_reports
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (report_id))))
)
