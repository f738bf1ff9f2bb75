-- For each business, the ten whose authors overlap most with its own.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (
        SELECT lower(business_id) AS business_id, lower(user_id) AS user_id FROM reviews
        UNION
        SELECT lower(business_id), lower(user_id) FROM tips
    )
    WHERE business_id NOT IN ('', 'none') AND user_id NOT IN ('', 'none')
), candidates AS (
    SELECT
        a.business_id,
        b.business_id AS similar_id,
        count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences AS a
    JOIN audiences AS b ON a.user_id = b.user_id AND a.business_id != b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT
    business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_id))::INTEGER
        AS position,
    similar_id,
    shared_users,
    similarity
FROM candidates
QUALIFY "position" <= 10
