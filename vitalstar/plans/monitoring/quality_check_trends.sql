WITH parsed AS (
    SELECT
        *,
        TRY_CAST(validation_result AS JSON) -> '$.result.element_count' AS elements,
        TRY_CAST(validation_result AS JSON) -> '$.result.unexpected_count' AS unexpected,
        json_type(elements) LIKE '%BIGINT' AND json_type(unexpected) LIKE '%BIGINT' AS usable
    FROM quality_checks
    WHERE check_timestamp IS NOT NULL
), days AS (
    SELECT
        check_name,
        check_timestamp::DATE AS check_date,
        count(*) AS checks,
        count(*) FILTER (check_passed) AS passed,
        count(*) FILTER (NOT check_passed) AS failed,
        count(*) FILTER (usable) AS usable_results,
        sum(if(usable, TRY_CAST(elements AS BIGINT), 0))::BIGINT AS element_count,
        sum(if(usable, TRY_CAST(unexpected AS BIGINT), 0))::BIGINT AS unexpected_count,
        passed / nullif(passed + failed, 0) AS pass_rate
    FROM parsed
    GROUP BY 1, 2
)
SELECT this.*, past.pass_rate AS previous_pass_rate
FROM days AS this
LEFT JOIN days AS past
    ON past.check_name = this.check_name AND past.check_date = this.check_date - 1
