WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[start:start + size - 1] AS stretch
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM texts)
    WHERE doc_id IS NULL AND size > 0
), stretches AS (
    SELECT doc_id, start, size, words[start:start + size - 1] AS stretch
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts WHERE doc_id IS NOT NULL),
        (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM stretches JOIN windows USING (size, stretch)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
