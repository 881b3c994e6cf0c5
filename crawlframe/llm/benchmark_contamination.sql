WITH texts AS (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
               translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, coalesce(text, '') AS body FROM documents
        UNION
        SELECT true, item_id, coalesce(text, '') FROM benchmark
    )
), placed AS (
    SELECT row, is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM placed
), windows AS (
    SELECT row AS item, id AS item_id, place AS item_place, len(passage) AS width, passage
    FROM ahead
    WHERE is_item AND len(passage) = least(n_words, 10)
), occurrences AS (
    SELECT row, place, item, item_id, width, place - item_place AS shift,
           place - row_number() OVER (PARTITION BY row, item, place - item_place ORDER BY place) AS stretch
    FROM (SELECT row, place, width, passage[:width] AS passage FROM ahead, (SELECT DISTINCT width FROM windows)
          WHERE NOT is_item)
    JOIN windows USING (width, passage)
), hits AS (
    SELECT row, count(DISTINCT place + step) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences JOIN range(10) AS steps(step) ON step < width
    GROUP BY row
), longest AS (
    SELECT row, max(length) AS longest_match
    FROM (SELECT row, count(*) + max(width) - 1 AS length FROM occurrences GROUP BY row, item, shift, stretch)
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated,
       coalesce(longest_match, 0) AS longest_match
FROM texts LEFT JOIN hits USING (row) LEFT JOIN longest USING (row)
WHERE NOT is_item
