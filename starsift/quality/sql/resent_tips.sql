-- The tips that follow one with the same author, business and text within a minute.
WITH sendings AS (
    SELECT DISTINCT
        lower(user_id) AS user_id,
        lower(business_id) AS business_id,
        text,
        try_cast(regexp_extract(
            trim(date, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$'
        ) AS TIMESTAMP) AS sent_at
    FROM tips
)
SELECT *, date_diff('second', lag(sent_at) OVER same_tip, sent_at) AS seconds_later
FROM sendings
WHERE COLUMNS(*) IS NOT NULL
WINDOW same_tip AS (PARTITION BY user_id, business_id, text ORDER BY sent_at)
QUALIFY seconds_later <= 60
