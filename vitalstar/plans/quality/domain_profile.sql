-- uses: raw_cells, source_columns
WITH counted AS (
    SELECT column_name, text, count(*) AS cells FROM raw_cells WHERE text IS NOT NULL GROUP BY ALL
)
SELECT
    column_name,
    count(text) AS distinct_values,
    count(text) = 1 AS single_valued,
    first(text ORDER BY cells DESC, text) AS top_value,
    coalesce(max(cells), 0) AS top_count,
    max(length(text))::INT AS max_length
FROM source_columns LEFT JOIN counted USING (column_name)
WHERE NOT holds_numbers
GROUP BY column_name
