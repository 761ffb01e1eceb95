WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS onward
    FROM placed
), item_windows AS (
    SELECT id AS item_id, onward AS passage FROM ahead WHERE is_item AND len(onward) = least(13, n_words)
), document_windows AS (
    SELECT id, place, onward[:size] AS passage
    FROM ahead JOIN (SELECT DISTINCT len(passage) AS size FROM item_windows) ON size <= len(onward)
    WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + len(passage))) AS place
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hit_words USING (id)
GROUP BY id, n_words
