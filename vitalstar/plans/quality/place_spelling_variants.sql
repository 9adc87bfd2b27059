-- uses: clean_reports
WITH names AS (
    SELECT
        level_name, place, count(*) AS reports,
        regexp_extract_all(
            translate(
                lower(regexp_replace(place, '\pM', '', 'g')), 'éèêëàâäîïôöùûüç', 'eeeeaaaiioouuuc'
            ),
            '[\pL\pN]+'
        ) AS words
    FROM clean_reports
    UNPIVOT (place FOR level_name IN (
        pays, region, province, district_sanitaire, commune, formation_sanitaire
    ))
    GROUP BY level_name, place
)
SELECT
    level_name, place, reports,
    first(place) OVER alike AS usual_spelling,
    first(reports) OVER alike AS usual_reports
FROM names
WHERE len(words) > 0
WINDOW alike AS (PARTITION BY level_name, words ORDER BY reports DESC, place)
QUALIFY place <> usual_spelling
