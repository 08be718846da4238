WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
runs AS (
    SELECT doc_id, item_id, least(len(words), 10) AS width, generate_subscripts(words, 1) AS place,
        unnest([words[start:start + 9] FOR start IN range(1, len(words) + 1)]) AS run
    FROM texts
),
quoted AS (
    SELECT document.doc_id, item.item_id, document.place + unnest(range(item.width)) AS place
    FROM runs AS document JOIN runs AS item
        ON document.run[1] = item.run[1] AND document.run[1:item.width] = item.run
    WHERE document.doc_id IS NOT NULL AND item.doc_id IS NULL AND len(item.run) = item.width
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN quoted USING (doc_id)
GROUP BY doc_id, n_words
