-- Each different naming of a friend, with whether the friend is a user and names back.
WITH links AS (
    SELECT DISTINCT *
    FROM (
        SELECT
            lower(user_id) AS user_id,
            lower(trim(unnest(string_split(friends, ',')), ' ')) AS friend_id
        FROM user_profiles
    )
    WHERE friend_id NOT IN ('', 'none', user_id)
)
SELECT
    *,
    EXISTS (FROM user_profiles AS u WHERE lower(u.user_id) = l.friend_id) AS is_known,
    EXISTS (FROM links AS back WHERE back.user_id = l.friend_id AND back.friend_id = l.user_id)
        AS is_mutual
FROM links AS l
