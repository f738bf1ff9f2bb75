-- The winning update of each review, raw and with its day.
SELECT DISTINCT ON (lower(review_id))
    *, try_cast(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS day
FROM review_updates
WHERE review_id IS NOT NULL
ORDER BY changed_at DESC, update_id DESC
