-- uses: region_months
SELECT
    this.region, this.annee, this.mois, this.deces_maternels, this.deces_neonatals, this.deces,
    this.deces - max(recent.deces) FILTER (recent.month_no = this.month_no - 1) AS month_change,
    avg(recent.deces) AS mean_3_months
FROM region_months AS this
JOIN region_months AS recent
    ON recent.region = this.region AND this.month_no - recent.month_no BETWEEN 0 AND 2
GROUP BY 1, 2, 3, 4, 5, 6
