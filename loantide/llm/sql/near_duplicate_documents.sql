WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingle_sets AS (
    SELECT doc_id,
        if(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS own
    FROM split
), shingles AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM shingle_sets
), links AS MATERIALIZED (
    SELECT ours.doc_id AS here, theirs.doc_id AS there
    FROM shingles AS ours JOIN shingles AS theirs USING (shingle)
    GROUP BY here, there, ours.size, theirs.size
    HAVING 100 * count(*) >= 80 * (ours.size + theirs.size - count(*))
), reached (doc_id, there) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.there FROM reached JOIN links ON links.here = reached.there
)
SELECT doc_id, any_value(len(own)) AS n_shingles, min(there) AS component_id, doc_id = min(there) AS kept
FROM shingle_sets JOIN reached USING (doc_id) GROUP BY doc_id
