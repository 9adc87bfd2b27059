SELECT
    region, district_sanitaire, annee, mois,
    count(*) AS expected,
    count(sent.geo_key) AS reported,
    100 * count(sent.geo_key) / count(*) AS completeness_pct
FROM geo_dimension AS g
JOIN time_dimension AS t ON date_jour >= effective_date AND date_jour < expiration_date
LEFT JOIN (SELECT DISTINCT geo_key, date_key FROM neonatal_facts) AS sent
    ON sent.geo_key = g.geo_key AND sent.date_key = t.date_key
GROUP BY ALL
