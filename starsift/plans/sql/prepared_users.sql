-- The distinct users with lower-cased ids and filled texts.
SELECT * REPLACE (
    coalesce(lower(user_id), 'NA') AS user_id,
    coalesce(nullif(name, 'None'), 'NA') AS name,
    coalesce(nullif(member_since, 'None'), 'NA') AS member_since,
    coalesce(nullif(friends, 'None'), 'NA') AS friends,
    coalesce(nullif(elite, 'None'), 'NA') AS elite
)
FROM (SELECT DISTINCT * FROM user_profiles)
