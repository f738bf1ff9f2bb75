-- What became of the lines of each delivered file.
-- uses: parsed_lines
SELECT
    dataset,
    file_name,
    count(*) AS total_lines,
    count(*) FILTER (is_blank) AS blank_lines,
    count(record) FILTER (dataset IN ('business', 'checkin', 'review', 'user', 'tip'))
        AS loaded_lines,
    total_lines - blank_lines - loaded_lines AS quarantined_lines
FROM parsed_lines
GROUP BY dataset, file_name
