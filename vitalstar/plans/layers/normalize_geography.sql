-- uses: clean_reports
SELECT
    c.pays, c.region, c.province, c.district_sanitaire, c.commune, c.formation_sanitaire, c.geo_id,
    count(*) AS reports,
    count(DISTINCT (r.pays, r.region, r.province, r.district_sanitaire, r.commune_arrondissement,
        r.formation_sanitaire)) AS spellings
FROM clean_reports AS c JOIN raw_reports AS r USING (report_id)
GROUP BY ALL
