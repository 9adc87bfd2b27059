-- uses: accepted_reports, winning_reports
WITH earlier AS (
    SELECT * FROM accepted_reports
    WHERE ingestion_timestamp < TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY formation_sanitaire, periode_date
        ORDER BY ingestion_timestamp DESC, report_id DESC
    ) = 1
)
SELECT
    periode_date,
    count(earlier.report_id) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (earlier.report_id <> final.report_id) AS rows_replaced,
    coalesce(sum(earlier.total_deces_neonatals), 0)::BIGINT AS deces_before,
    sum(final.total_deces_neonatals)::BIGINT AS deces_after,
    max(final.ingestion_timestamp) >= TIMESTAMP '2026-01-01' AS rewritten
FROM winning_reports AS final LEFT JOIN earlier USING (formation_sanitaire, periode_date)
GROUP BY periode_date
