-- uses: accepted_reports
WITH lists AS (
    SELECT count(*) AS rows_checked, list(COLUMNS('^(deces|nouveau|total|taux|couverture)')::DOUBLE)
    FROM accepted_reports
), described AS (
    SELECT
        *,
        list_avg(numbers) AS mean,
        list_stddev_samp(numbers) * sign(list_max(numbers) - list_min(numbers)) AS std
    FROM lists
    UNPIVOT INCLUDE NULLS (numbers FOR column_name IN (COLUMNS(* EXCLUDE (rows_checked))))
), extremes AS (
    SELECT column_name, count(*) AS found
    FROM (SELECT column_name, mean, std, unnest(numbers) AS value FROM described)
    WHERE std > 0 AND abs(value - mean) > 5 * std
    GROUP BY ALL
)
SELECT
    column_name, rows_checked, mean, std,
    coalesce(found, 0) AS outliers,
    outliers = 0 OR 100 * outliers < rows_checked AS check_passed
FROM described LEFT JOIN extremes USING (column_name)
