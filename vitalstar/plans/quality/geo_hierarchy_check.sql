-- uses: clean_reports
WITH levels (level_name, parent, place, child) AS (
    SELECT 'region', pays, region, province FROM clean_reports
    UNION ALL SELECT 'province', region, province, district_sanitaire FROM clean_reports
    UNION ALL SELECT 'district_sanitaire', province, district_sanitaire, commune FROM clean_reports
    UNION ALL SELECT 'commune', district_sanitaire, commune, formation_sanitaire FROM clean_reports
)
SELECT
    level_name, place,
    count(*) AS reports,
    count(DISTINCT child) AS children,
    count(DISTINCT parent) AS parents,
    first(parent ORDER BY under_parent DESC, parent) AS main_parent,
    count(DISTINCT parent) = 1 AS is_consistent
FROM (SELECT *, count(*) OVER (PARTITION BY level_name, place, parent) AS under_parent FROM levels)
GROUP BY level_name, place
