-- All but geo_key, whose new values are the job's choice.
-- uses: reported_facilities
SELECT * EXCLUDE (geo_key) FROM geo_dimension
UNION ALL
SELECT *, NULL, NULL, DATE '2026-02-01', DATE '9999-12-31', true, 1
FROM reported_facilities
WHERE formation_sanitaire NOT IN (SELECT formation_sanitaire FROM geo_dimension WHERE is_current)
