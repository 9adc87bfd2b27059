-- uses: winning_reports
WITH months AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY formation_sanitaire ORDER BY periode_date)
        - row_number() OVER (
            PARTITION BY formation_sanitaire, pays, region, province, district_sanitaire, commune
            ORDER BY periode_date
        ) AS months_elsewhere
    FROM winning_reports
), stays AS (
    SELECT
        pays, region, province, district_sanitaire, commune, formation_sanitaire, months_elsewhere,
        min(periode_date) AS effective_date, count(*) AS reports
    FROM months
    GROUP BY ALL
)
SELECT
    pays, region, province, district_sanitaire, commune, formation_sanitaire,
    (row_number() OVER history)::INT AS version_no,
    effective_date,
    lead(effective_date, 1, DATE '9999-12-31') OVER history AS expiration_date,
    lead(effective_date) OVER history IS NULL AS is_current,
    reports
FROM stays
WINDOW history AS (PARTITION BY formation_sanitaire ORDER BY effective_date)
