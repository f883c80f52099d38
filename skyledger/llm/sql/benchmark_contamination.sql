-- Every window of every document, joined to every window of every benchmark item.
WITH split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
    FROM split, sizes
    WHERE NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT doc.id, len(list_distinct(flatten(list(range(doc.start, doc.start + doc.size))))) AS n_hit,
        list_sort(list(DISTINCT item.id::VARCHAR)) AS item_ids
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
