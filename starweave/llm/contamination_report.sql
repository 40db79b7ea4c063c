WITH texts AS (
    SELECT is_item, id, md5(text) AS version,
        regexp_extract_all(lower(text), '[^[:space:][:punct:]]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, version, n,
        list(word) OVER (
            PARTITION BY is_item, id, version ORDER BY place
            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (
        SELECT is_item, id, version, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM texts)
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY is_item, id, version) AS n_shingles
    FROM (
        SELECT DISTINCT is_item, id, version, array_to_string(run[:width], ' ') AS shingle
        FROM runs, widths
        WHERE len(run) >= width AND (NOT is_item OR width = least(n, 5)))
), matches AS (
    SELECT doc.id AS doc_id, item.id AS item_id, count(*) / item.n_shingles AS containment
    FROM shingles doc JOIN shingles item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item AND item.id IS NOT NULL
    GROUP BY doc.id, item.id, item.version, item.n_shingles
    HAVING containment >= 0.5
)
SELECT doc_id, count(item_id) > 0 AS contaminated,
    list_sort(list_distinct(list(item_id))) AS item_ids,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
