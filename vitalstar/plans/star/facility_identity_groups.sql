WITH RECURSIVE slugged AS (
    SELECT
        *,
        trim(regexp_replace(
            translate(lower(formation_sanitaire), 'éèêëàâäîïôöùûüç', 'eeeeaaaiioouuuc'),
            '[^\pL\pN]+', '_', 'g'
        ), '_') AS name_slug
    FROM geo_dimension
), links AS (
    SELECT a.geo_key AS one, b.geo_key AS other
    FROM slugged AS a JOIN slugged AS b USING (name_slug) WHERE name_slug <> ''
    UNION
    SELECT a.geo_key, b.geo_key
    FROM slugged AS a JOIN slugged AS b USING (code_formation) WHERE code_formation <> ''
), reachable (geo_key, reached) AS (
    SELECT geo_key, geo_key FROM slugged
    UNION
    SELECT geo_key, other FROM reachable JOIN links ON one = reached
)
SELECT
    geo_key, name_slug, group_key,
    count(*) OVER (PARTITION BY group_key) AS group_size,
    count(*) FILTER (is_current) OVER (PARTITION BY group_key) AS current_rows
FROM slugged
JOIN (SELECT geo_key, min(reached) AS group_key FROM reachable GROUP BY ALL) USING (geo_key)
