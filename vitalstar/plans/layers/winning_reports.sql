-- The silver row received last for each facility and month.
-- uses: accepted_reports
SELECT
    *,
    count(*) OVER competitors AS versions,
    count(DISTINCT geo_id) OVER competitors AS competing_places
FROM accepted_reports
WINDOW competitors AS (PARTITION BY formation_sanitaire, periode_date)
QUALIFY row_number() OVER (competitors ORDER BY ingestion_timestamp DESC, report_id DESC) = 1
