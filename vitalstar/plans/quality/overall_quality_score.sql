-- uses: cleaning_validation_report
WITH figures AS (
    SELECT
        1 - avg(metric_value) FILTER (metric = 'missing_values_pct') / 100 AS completeness,
        max(metric_value) FILTER (metric = 'original_rows') AS received,
        max(metric_value) FILTER (metric = 'final_rows') AS kept,
        max(metric_value) FILTER (metric = 'duplicates') AS repeats,
        (SELECT count(pays || region) FROM raw_reports) AS valid
    FROM cleaning_validation_report
)
SELECT
    completeness,
    kept / nullif(received, 0) AS validity,
    coalesce(1 - repeats / nullif(kept, 0), 1) AS uniqueness,
    0.4 * completeness + 0.4 * validity + 0.2 * uniqueness AS quality_score,
    kept / nullif(valid, 0) AS retention,
    coalesce(quality_score > 0.8, false) AS score_passed,
    coalesce(retention >= 0.95, false) AS retention_passed
FROM figures
