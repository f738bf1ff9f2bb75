WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest([
        {start: i, passage: array_to_string(words[i:i + size - 1], ' ')}
        FOR i IN range(1, len(words) - size + 2)], recursive := true)
    FROM worded, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i USING (passage)
    WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
