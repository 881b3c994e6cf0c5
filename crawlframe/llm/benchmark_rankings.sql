WITH texts AS (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
               translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (
        SELECT false AS is_item, doc_id AS id, text AS body FROM documents
        UNION ALL
        SELECT DISTINCT true, item_id, text FROM benchmark
    )
), counts AS MATERIALIZED (
    SELECT row, is_item, id, length, term, count(*) AS tf
    FROM (SELECT row, is_item, id, len(terms) AS length, unnest(terms) AS term FROM texts)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row) AS documents, sum(tf) AS terms FROM counts WHERE NOT is_item
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus
    WHERE NOT is_item
    GROUP BY term, documents
), scores AS (
    SELECT item.row AS item_row, item.id AS item_id, doc.id AS doc_id,
           sum(item.tf * weight * (1000000000 * doc.tf
               // (1000 * doc.tf + 12 * (75 + 25 * doc.length * documents // terms))))::BIGINT AS score
    FROM counts AS item JOIN counts AS doc USING (term) JOIN weights USING (term), corpus
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY item.row, item.id, doc.row, doc.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_row ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
