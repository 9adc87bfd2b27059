-- uses: raw_cells, report_contents, source_columns
SELECT
    column_name,
    if(holds_numbers, 'numeric', 'text') AS column_kind,
    count(report_id) AS total_rows,
    (SELECT count(*) - count(DISTINCT content) FROM report_contents) AS duplicates,
    count(report_id) - count(text) AS missing_count,
    100 * (count(report_id) - count(text)) / nullif(count(report_id), 0) AS missing_pct,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM source_columns
LEFT JOIN (SELECT *, if(is_proportion, number, NULL) AS value FROM raw_cells) USING (column_name)
GROUP BY column_name, holds_numbers
