WITH numbered AS (
    SELECT row_number() OVER (ORDER BY line_no) - 3 AS place,
        regexp_extract_all(line, '[^ \t]+') AS fields,
        (SELECT count(*) FROM ratings WHERE idx = 5) AS n_qual
    FROM mm_lines
)
SELECT if(place <= n_qual, 'qual', 'probe') AS dataset,
    if(place <= n_qual, place, place - n_qual) AS seq_no,
    CASE WHEN len(fields) = 3 AND regexp_full_match(fields[3], '-?[0-9]{1,9}([.][0-9]+)?')
        THEN TRY_CAST(fields[3] AS DOUBLE) END AS pred
FROM numbered WHERE place > 0
