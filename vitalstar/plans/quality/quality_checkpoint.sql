-- uses: raw_cells, source_columns
WITH counted AS (
    SELECT
        rule_id,
        CASE
            WHEN expectation_type = 'expect_column_values_to_not_be_null'
                THEN count(report_id) - count(text)
            WHEN expectation_type = 'expect_column_values_to_be_in_set' AND NOT holds_numbers
                THEN count(text) - count(*) FILTER (list_contains(value_set, text))
            WHEN expectation_type = 'expect_column_values_to_be_between'
                THEN count(text) FILTER (value IS NULL OR value < min_value OR value > max_value)
        END AS unexpected_count,
        if(expectation_type LIKE '%null', count(report_id), count(text)) AS considered
    FROM expectation_rules
    JOIN source_columns ON column_name = checked_column
    LEFT JOIN (
        SELECT *, if(is_proportion, TRY_CAST(text AS DOUBLE), number) AS value FROM raw_cells
    ) USING (column_name)
    GROUP BY rule_id, expectation_type, holds_numbers
)
SELECT
    rule_id, suite_name, expectation_type, checked_column,
    (SELECT count(*) FROM raw_reports) AS element_count,
    unexpected_count,
    100 * unexpected_count / nullif(considered, 0) AS unexpected_percent,
    coalesce(unexpected_count = 0, false) AS success
FROM expectation_rules LEFT JOIN counted USING (rule_id)
