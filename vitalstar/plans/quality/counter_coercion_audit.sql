-- uses: raw_cells, source_columns
SELECT
    column_name,
    count(report_id) - count(text) AS null_cells,
    count(number) AS number_cells,
    count(text) - count(number) AS bad_cells,
    count(*) FILTER (number < 0) AS negative_cells,
    count(*) FILTER (number <> floor(number)) AS fraction_cells,
    coalesce(sum(number), 0) AS coerced_sum,
    first(text ORDER BY alike DESC, text) FILTER (text IS NOT NULL AND number IS NULL)
        AS top_bad_text
FROM source_columns
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY column_name, text) AS alike FROM raw_cells)
    USING (column_name)
WHERE holds_counts
GROUP BY column_name
