-- uses: accepted_reports
WITH reported AS (
    SELECT formation_sanitaire, periode_date FROM accepted_reports
    WHERE periode_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
), due AS (
    SELECT
        formation_sanitaire,
        unnest(range(min(periode_date), DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS periode_date
    FROM reported
    GROUP BY formation_sanitaire
), silent AS (
    SELECT
        *,
        12 * year(periode_date) + month(periode_date)
            - row_number() OVER (PARTITION BY formation_sanitaire ORDER BY periode_date) AS stretch
    FROM (SELECT * FROM due EXCEPT SELECT * FROM reported)
)
SELECT
    formation_sanitaire,
    min(periode_date) AS gap_start,
    max(periode_date) AS gap_end,
    count(*)::INT AS months_missing,
    max(periode_date) = DATE '2025-12-01' AS is_open
FROM silent
GROUP BY formation_sanitaire, stretch
