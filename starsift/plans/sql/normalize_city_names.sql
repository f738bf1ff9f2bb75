-- Each raw city spelling with its normalised name.
WITH bare AS (
    SELECT
        city AS raw_city,
        regexp_replace(city, '[0-9!#$%&''()*+,./:=?@^_{}-]', '', 'g') AS name,
        count(*) AS business_rows
    FROM businesses
    GROUP BY ALL
), split AS (
    SELECT *, regexp_extract_all(upper(name[1]) || lower(name[2:]), '[^\pZ\t-\r\x{85}]+') AS words
    FROM bare
)
SELECT
    raw_city,
    trim(array_to_string(list_transform(words, lambda word: CASE
        WHEN word IN (
            'afb', 'ap', 'balance', 'beach', 'boro', 'cbd', 'city', 'county', 'fl', 'heights',
            'hts', 'in', 'industrial', 'mall', 'manor', 'neighbors', 'pa', 'park', 'place',
            'township', 'twp', 'village'
        ) THEN '' ELSE word
    END), ' '), ' ') AS city,
    business_rows
FROM split
