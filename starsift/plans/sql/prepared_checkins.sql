-- One dated row per visit.
-- uses: visits
SELECT business_id, day AS date FROM visits
