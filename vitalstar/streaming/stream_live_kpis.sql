-- uses: winning_reports
SELECT
    region, periode_date,
    count(*) AS facilities,
    sum(deces_maternels_total)::BIGINT AS deces_maternels,
    sum(deces_maternels_audites)::BIGINT AS deces_audites,
    sum(total_deces_neonatals)::BIGINT AS deces_neonatals
FROM winning_reports
GROUP BY ALL
