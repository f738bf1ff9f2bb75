-- The tips that occur more than once.
SELECT *, count(*) AS copies FROM tips GROUP BY ALL HAVING copies > 1
