-- The reviews that use each word, per whole star rating.
WITH texts AS (
    SELECT
        stars::INT AS stars,
        list_distinct(regexp_extract_all(lower(text), '\pL+')) AS words,
        count(*) OVER (PARTITION BY stars) AS total
    FROM (SELECT DISTINCT * FROM reviews WHERE stars IN (1, 2, 3, 4, 5) AND text <> 'None')
)
SELECT stars, word, count(*) AS review_count, count(*) / total AS share
FROM (SELECT stars, total, unnest(words) AS word FROM texts)
GROUP BY stars, word, total
