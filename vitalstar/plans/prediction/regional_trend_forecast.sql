-- uses: region_months
SELECT
    region,
    ((x - 1) // 12)::INT AS annee,
    ((x - 1) % 12 + 1)::INT AS mois,
    points, slope,
    intercept + slope * x AS forecast
FROM (
    SELECT
        region,
        count(*)::INT AS points,
        regr_slope(deces, month_no) AS slope,
        regr_intercept(deces, month_no) AS intercept,
        max(month_no) + unnest([1, 2, 3]) AS x
    FROM region_months
    GROUP BY region
    HAVING count(*) >= 2
)
