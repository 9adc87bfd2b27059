-- uses: accepted_reports
SELECT
    'facility_month' AS rule_name, formation_sanitaire, date_key,
    count(*) AS occurrences, min(report_id) AS first_report_id
FROM accepted_reports
GROUP BY formation_sanitaire, date_key
HAVING occurrences > 1
UNION ALL
SELECT
    'facility_name', formation_sanitaire, 0,
    count(DISTINCT (pays, region, province, district_sanitaire, commune)) AS places, min(report_id)
FROM accepted_reports
GROUP BY formation_sanitaire
HAVING places > 1
