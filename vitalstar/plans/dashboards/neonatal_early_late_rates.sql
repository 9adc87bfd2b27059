-- Each quotient is taken in whole hundredths, so that it is exact.
SELECT
    fait_id, geo_key, date_key, total_deces,
    TRY_CAST(0.01 * sign(early * total_deces) * (
        (2 * abs(early) + abs(total_deces)) // nullif(2 * abs(total_deces), 0)
    ) AS DECIMAL(10, 2)) AS taux_mortalite_precoce,
    TRY_CAST(0.01 * sign(late * total_deces) * (
        (2 * abs(late) + abs(total_deces)) // nullif(2 * abs(total_deces), 0)
    ) AS DECIMAL(10, 2)) AS taux_mortalite_tardive
FROM (
    SELECT
        *,
        deces_0_6_jours::BIGINT + deces_7_28_jours AS total_deces,
        (100 * taux_mortalite_neonatale)::HUGEINT * deces_0_6_jours AS early,
        (100 * taux_mortalite_neonatale)::HUGEINT * deces_7_28_jours AS late
    FROM neonatal_facts
)
