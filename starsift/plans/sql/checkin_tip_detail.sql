-- Every combination of a visit, a same-day tip, a row of its author and a row of the business.
-- uses: prepared_businesses, prepared_checkins, prepared_tips, prepared_users
SELECT
    b.name, b.business_id, b.address, b.city, b.state, b.stars,
    v.date AS checkinDate, u.name AS user_name, u.average_stars
FROM prepared_businesses AS b
JOIN prepared_checkins AS v USING (business_id)
JOIN prepared_tips AS t ON lower(t.business_id) = b.business_id AND t.date = v.date
JOIN prepared_users AS u ON lower(u.user_id) = lower(t.user_id)
