-- Each raw city spelling with its display name.
WITH bare AS (
    SELECT
        city AS raw_city,
        regexp_replace(trim(lower(city), ' '), '[!#$%&''()*+,./:<=>?@^_{}-]', '', 'g') AS name,
        count(*) AS business_rows
    FROM businesses
    GROUP BY ALL
)
SELECT
    raw_city,
    array_to_string(
        list_transform(string_split(name, ' '), lambda word: upper(word[1]) || word[2:]), ' '
    ) AS city,
    business_rows
FROM bare
