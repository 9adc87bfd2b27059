-- uses: region_months
SELECT
    *,
    coalesce(baseline_std > 0 AND abs(deces - baseline_mean) > 5 * baseline_std, false) AS is_alert
FROM (
    SELECT
        this.region, this.annee, this.mois, this.deces,
        count(past.deces)::INT AS baseline_months,
        if(count(past.deces) >= 6, avg(past.deces), NULL) AS baseline_mean,
        if(count(past.deces) >= 6, stddev_samp(past.deces), NULL) AS baseline_std
    FROM region_months AS this
    LEFT JOIN region_months AS past
        ON past.region = this.region AND this.month_no - past.month_no BETWEEN 1 AND 12
    GROUP BY 1, 2, 3, 4
)
