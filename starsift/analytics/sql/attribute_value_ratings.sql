-- Business rows, mean stars and share open per attribute and value.
SELECT
    attribute,
    coalesce(nullif(raw_value, 'None'), 'NA') AS value,
    count(*) AS business_rows,
    avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars,
    avg(is_open) FILTER (is_open IN (0, 1)) AS open_share
FROM (SELECT stars, is_open, attributes.* FROM (SELECT DISTINCT * FROM businesses))
UNPIVOT INCLUDE NULLS (raw_value FOR attribute IN (COLUMNS(* EXCLUDE (stars, is_open))))
GROUP BY ALL
