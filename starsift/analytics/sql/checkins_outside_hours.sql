-- Timed visits per business with stated hours, and those in none of its spans.
-- uses: visits
WITH stated AS (
    SELECT
        lower(business_id) AS business_id,
        unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday,
        unnest([
            hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday,
            hours.Saturday, hours.Sunday
        ]) AS span
    FROM businesses
), numbers AS (
    SELECT *, try_cast(regexp_split_to_array(span, '[:-]') AS INT[]) AS n
    FROM stated
    WHERE regexp_full_match(span, '\d\d?:\d\d?-\d\d?:\d\d?')
), spans AS (
    SELECT business_id, weekday, n[1] * 60 + n[2] AS opens, n[3] * 60 + n[4] AS closes
    FROM numbers
    WHERE n[1] <= 23 AND n[2] <= 59 AND n[3] <= 23 AND n[4] <= 59
), timed AS (
    SELECT business_id, isodow(time) AS weekday, hour(time) * 60 + minute(time) AS clock
    FROM visits
    WHERE time IS NOT NULL AND business_id IN (SELECT business_id FROM spans)
)
SELECT
    business_id,
    count(*) AS checkin_count,
    count(*) FILTER (NOT EXISTS (
        FROM spans AS s
        WHERE s.business_id = v.business_id AND (
            s.weekday = v.weekday AND clock >= opens AND (clock < closes OR closes <= opens)
            OR s.weekday % 7 + 1 = v.weekday AND closes <= opens AND clock < closes
        )
    )) AS outside_count
FROM timed AS v
GROUP BY business_id
