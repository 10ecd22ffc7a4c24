-- The words of each document that lie in 13 consecutive words of an item, or a whole shorter one.
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
), item_windows AS (
    SELECT id AS item_id, n, start, array_to_string(words[start + 1 : start + n], ' ') AS passage
    FROM (
        SELECT id, words, least(len(words), 13) AS n,
            unnest(range(greatest(len(words) - 12, 1))) AS start
        FROM texts WHERE side = 'item' AND len(words) > 0
    )
), document_windows AS (
    SELECT id AS doc_id, unnest(range(len(words) - n + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + n], ' ') FOR i IN range(len(words) - n + 1)])
            AS passage
    FROM (
        SELECT id, words, unnest((SELECT list(DISTINCT n) FROM item_windows)) AS n
        FROM texts WHERE side = 'document'
    )
), hits AS (
    SELECT doc_id, item_id, n, d.start, d.start - i.start AS shift,
        d.start - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY d.start) AS chain
    FROM document_windows d JOIN item_windows i USING (passage)
), matches AS (
    SELECT doc_id, item_id::VARCHAR AS item, range(min(start), max(start + n)) AS covered
    FROM hits GROUP BY doc_id, item_id, shift, chain
), found AS (
    SELECT doc_id AS id, list_unique(flatten(list(covered)))::BIGINT AS n_hit,
        count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS items,
        max(len(covered)) AS longest
    FROM matches GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN found USING (id)
WHERE side = 'document'
