-- Every run of a document's words is looked up among the items' windows.
WITH split AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE doc_id IS NULL AND width > 0
), runs AS (
    SELECT doc_id, item_id, unnest(list_transform(range(len(words) - width + 1), lambda i: {
        places: range(i, i + width), run: array_to_string(words[i + 1:i + width], ' ')
    }), max_depth := 2)
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), hits AS (
    SELECT
        d.doc_id,
        list_unique(flatten(list(d.places)))::BIGINT AS n_hit,
        list_sort(list_distinct(list(i.item_id))) AS item_ids
    FROM runs AS d JOIN runs AS i USING (run)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
    GROUP BY d.doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
