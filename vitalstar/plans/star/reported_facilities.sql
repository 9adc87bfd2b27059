-- Each facility as its newest report places it.
-- uses: accepted_reports
SELECT pays, region, province, district_sanitaire, commune, formation_sanitaire, geo_id
FROM accepted_reports
QUALIFY row_number() OVER (
    PARTITION BY formation_sanitaire
    ORDER BY periode_date DESC, ingestion_timestamp DESC, report_id DESC
) = 1
