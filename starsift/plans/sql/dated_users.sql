-- The distinct raw users, each with the day of signing up.
SELECT DISTINCT
    *, try_cast(regexp_extract(trim(member_since, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS signup_day
FROM user_profiles
