WITH split AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [trim(field, ' ' || chr(9)) FOR field IN string_split(coalesce(line, ''), ',')] AS fields
    FROM csv_lines
), headers AS (
    SELECT file_name, fields AS titles,
        ['User Number', 'Movie Number', 'Date Number', 'Rating'] AS wanted,
        [title FOR title IN fields IF list_contains(wanted, title)] AS found,
        CASE
            WHEN len(found) > list_unique(found) THEN 'duplicate'
            WHEN len(found) < 4 THEN 'missing'
            ELSE 'ok'
        END AS header_status
    FROM split WHERE is_header
), parsed AS (
    SELECT file_name, line_no,
        [
            CASE
                WHEN regexp_full_match(field, '[+-]?') THEN 0
                WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN TRY_CAST(field AS BIGINT)
            END
            FOR field IN [fields[list_position(titles, title)] FOR title IN wanted]
        ] AS numbers,
        len(fields) - len(titles) AS surplus
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND header_status = 'ok'
)
SELECT file_name, header_status, count(*) - 1 AS n_lines,
    if(header_status = 'ok', count(*) FILTER (surplus < 0), NULL) AS n_too_few,
    if(header_status = 'ok', count(*) FILTER (surplus > 0), NULL) AS n_too_many,
    if(header_status = 'ok', count(*) FILTER (surplus = 0 AND list_count(numbers) < 4), NULL)
        AS n_bad_number,
    if(header_status = 'ok', count(*) FILTER (surplus = 0 AND list_count(numbers) = 4), NULL)
        AS n_good,
    min(line_no) FILTER (surplus != 0 OR list_count(numbers) < 4) AS first_bad_line
FROM csv_lines JOIN headers USING (file_name) LEFT JOIN parsed USING (file_name, line_no)
GROUP BY file_name, header_status
