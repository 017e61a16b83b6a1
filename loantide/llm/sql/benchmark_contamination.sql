WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT list(DISTINCT least(len(words), 10)) AS widths FROM split WHERE doc_id IS NULL AND len(words) > 0
), sized AS (
    SELECT *, unnest(if(doc_id IS NULL, [least(len(words), 10)], (SELECT widths FROM widths))) AS width
    FROM split WHERE len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM sized
), hits AS (
    SELECT found.doc_id, wanted.item_id, unnest(range(found.place, found.place + found.width)) AS place
    FROM windows AS found JOIN windows AS wanted USING (run)
    WHERE found.doc_id IS NOT NULL AND wanted.doc_id IS NULL
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
