SELECT line_no, TRY_CAST(i.line AS INTEGER) AS idx,
    TRY_CAST(split_part(d.line, ' ', 1) AS BIGINT) AS user_id,
    TRY_CAST(split_part(d.line, ' ', 2) AS BIGINT) AS movie_id,
    TRY_CAST(split_part(d.line, ' ', 3) AS BIGINT) AS day_no,
    TRY_CAST(split_part(d.line, ' ', 4) AS BIGINT) AS rating
FROM dta_lines d JOIN idx_lines i USING (line_no)
WHERE regexp_full_match(d.line, '[0-9]{1,18}( [0-9]{1,18}){3}')
    AND regexp_full_match(i.line, '[1-5]')
