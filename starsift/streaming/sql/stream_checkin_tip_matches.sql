-- Every pair of a visit and a tip with the same business and day.
-- uses: visits, dated_tips
SELECT v.business_id, v.day, lower(t.user_id) AS user_id, t.text
FROM visits AS v JOIN dated_tips AS t ON lower(t.business_id) = v.business_id AND t.day = v.day
