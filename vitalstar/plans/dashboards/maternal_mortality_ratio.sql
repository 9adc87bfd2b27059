-- uses: winning_reports
SELECT
    region, annee,
    count(*) AS reports,
    count(births) AS usable_reports,
    coalesce(sum(deces_maternels_total) FILTER (births >= 0), 0)::BIGINT AS deces_maternels,
    coalesce(sum(births), 0)::BIGINT AS naissances_vivantes,
    1e5 * sum(deces_maternels_total) FILTER (births >= 0) / nullif(sum(births), 0)
        AS ratio_pour_100k,
    avg(taux_mortalite_maternelle::DOUBLE) FILTER (births >= 0) AS taux_declare_moyen
FROM winning_reports
LEFT JOIN (
    SELECT report_id, naissances_vivantes AS births FROM report_births WHERE births >= 0
) USING (report_id)
GROUP BY region, annee
