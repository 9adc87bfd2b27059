-- All but geo_key, whose new values are the job's choice.
-- uses: reported_facilities
WITH opened AS (
    SELECT
        r.* EXCLUDE (geo_id),
        CASE WHEN g.geo_key IS NULL THEN r.geo_id ELSE g.code_formation END,
        g.latitude, g.longitude, DATE '2026-02-01', DATE '9999-12-31', true,
        1 + (
            SELECT coalesce(max(version_no), 0) FROM geo_dimension AS earlier
            WHERE earlier.formation_sanitaire = r.formation_sanitaire
        )
    FROM reported_facilities AS r
    LEFT JOIN geo_dimension AS g ON g.formation_sanitaire = r.formation_sanitaire AND g.is_current
    WHERE g.geo_key IS NULL
        OR [g.pays, g.region, g.province, g.district_sanitaire, g.commune]
            <> [r.pays, r.region, r.province, r.district_sanitaire, r.commune]
), stored AS (
    SELECT
        *,
        is_current AND formation_sanitaire IN (SELECT formation_sanitaire FROM opened) AS closes
    FROM geo_dimension
)
SELECT * EXCLUDE (geo_key, closes) REPLACE (
    CASE WHEN closes THEN DATE '2026-02-01' ELSE expiration_date END AS expiration_date,
    is_current AND NOT closes AS is_current
)
FROM stored
UNION ALL
SELECT * FROM opened
