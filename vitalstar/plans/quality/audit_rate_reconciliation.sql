-- uses: clean_reports
SELECT
    report_id, c.region, c.formation_sanitaire, periode_date,
    r.proportion_deces_maternels_audites AS stated_rate,
    100 * c.deces_maternels_audites / nullif(c.deces_maternels_total, 0) AS computed_rate,
    CASE WHEN computed_rate IS NULL THEN 'no_deaths'
        WHEN computed_rate > 0 AND abs(stated_rate / 100 - computed_rate) <= 1 THEN 'hundredfold'
        ELSE 'different' END AS finding
FROM clean_reports AS c JOIN raw_reports AS r USING (report_id)
WHERE isfinite(stated_rate) AND abs(stated_rate - coalesce(computed_rate, 0)) > 1
