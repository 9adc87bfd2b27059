-- The month that each period label names, null if it names none.
WITH labels AS (
    SELECT DISTINCT
        periode,
        string_split(lower(trim(regexp_replace(periode, '[\t-\r\x85\pZ]+', ' ', 'g'))), ' ')
            AS words
    FROM raw_reports
), parts AS (
    SELECT
        periode,
        coalesce(
            list_position(['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août',
                'septembre', 'octobre', 'novembre', 'décembre'], words[1]),
            list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                'september', 'october', 'november', 'december'], words[1]),
            CASE words[1] WHEN 'fevrier' THEN 2 WHEN 'aout' THEN 8 WHEN 'decembre' THEN 12 END
        ) AS month_no,
        CASE WHEN len(words) = 2 AND regexp_full_match(words[2], '\d{4}')
            THEN TRY_CAST(words[2] AS INT) END AS year_no
    FROM labels
)
SELECT
    periode,
    CASE WHEN year_no BETWEEN 1678 AND 2261 THEN make_date(year_no, month_no, 1) END
        AS periode_date,
    year(periode_date)::INT AS annee,
    month(periode_date)::INT AS mois,
    quarter(periode_date)::INT AS trimestre,
    ((month(periode_date) + 5) // 6)::INT AS semestre
FROM parts
