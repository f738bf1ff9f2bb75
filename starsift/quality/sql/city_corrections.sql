-- For each rare city, the commonest one that is one edit away and has thrice its businesses.
-- uses: city_typo_pairs
WITH both_ways (state, city, businesses, corrected_city, corrected_businesses) AS (
    SELECT state, city_a, businesses_a, city_b, businesses_b FROM city_typo_pairs
    UNION ALL SELECT state, city_b, businesses_b, city_a, businesses_a FROM city_typo_pairs
)
SELECT DISTINCT ON (state, city) *
FROM both_ways
WHERE corrected_businesses >= 3 * businesses
ORDER BY corrected_businesses DESC, corrected_city
