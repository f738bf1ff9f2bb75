WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest([
        {place: i, word: words[i], passage: if(i + 49 <= len(words), words[i:i + 49], NULL)}
        FOR i IN range(1, len(words) + 1)], recursive := true)
    FROM worded
), judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL
        AND doc_id > min(doc_id) OVER (PARTITION BY array_to_string(passage, ' ')) AS starts_repeat
    FROM placed
), covered AS (
    SELECT *,
        bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
