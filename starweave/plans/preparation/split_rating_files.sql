WITH checked AS (
    SELECT coalesce(d.line_no, i.line_no) AS line_no, d.line,
        CASE
            WHEN d.line_no IS NULL OR i.line_no IS NULL THEN 'unpaired'
            WHEN NOT regexp_full_match(coalesce(d.line, ''), '[0-9]{1,18}( [0-9]{1,18}){3}')
                THEN 'bad_data'
            WHEN NOT regexp_full_match(coalesce(i.line, ''), '[1-5]') THEN 'bad_index'
        END AS reason,
        ['train', 'val', 'hidden', 'probe', 'qual'][TRY_CAST(i.line AS INTEGER)] AS split
    FROM dta_lines d FULL JOIN idx_lines i ON d.line_no = i.line_no
), kept AS (
    SELECT line_no, coalesce(reason, split) AS split_name, if(reason IS NULL, line, NULL) AS line
    FROM checked
)
SELECT line_no, split_name,
    TRY_CAST(split_part(line, ' ', 1) AS BIGINT) AS user_id,
    TRY_CAST(split_part(line, ' ', 2) AS BIGINT) AS movie_id,
    TRY_CAST(split_part(line, ' ', 3) AS BIGINT) AS day_no,
    TRY_CAST(split_part(line, ' ', 4) AS BIGINT) AS rating
FROM kept
