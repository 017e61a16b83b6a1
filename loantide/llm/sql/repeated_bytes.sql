-- Texts are spelled in hexadecimal, two digits to a byte.
WITH spelled AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte FROM spelled
), windows AS (
    SELECT doc_id, place, md5_number(digits[2 * place + 1 : 2 * place + 800]) AS content
    FROM (SELECT doc_id, digits, unnest(range(n_bytes - 399)) AS place FROM spelled)
), repeated AS (
    SELECT doc_id, place, place + 400 AS reach FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), marked AS (
    SELECT doc_id, place, byte, coalesce(max(reach) OVER (PARTITION BY doc_id ORDER BY place), 0) > place AS gone
    FROM bytes LEFT JOIN repeated USING (doc_id, place)
), totals AS (
    SELECT doc_id, count_if(gone) AS n_removed, count_if(gone AND NOT follows_gone) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT gone) AS kept
    FROM (SELECT *, lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_gone FROM marked)
    GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed, coalesce(n_spans, 0)::BIGINT AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM spelled LEFT JOIN totals USING (doc_id)
