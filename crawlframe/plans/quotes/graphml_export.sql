-- The nodes and edges of the quotes that XML can hold.
WITH quotes AS (
    SELECT row_number() OVER (ORDER BY scraped_at, quote_id) AS turn, coalesce(author_name, '') AS author, text, tags
    FROM quote_records WHERE text IS NOT NULL
        AND NOT regexp_matches(concat(text, author_name, array_to_string(tags, '')),
            '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
),
tagged AS (
    SELECT * FROM (SELECT turn, text, unnest(tags) AS tag FROM quotes) WHERE tag IS NOT NULL
),
edges AS (
    SELECT src, dst, last(relation ORDER BY turn, step) AS relation
    FROM (SELECT turn, 1 AS step, author AS src, text AS dst, 'wrote' AS relation FROM quotes
        UNION ALL SELECT turn, 2, text, tag, 'has_tag' FROM tagged)
    GROUP BY src, dst
),
nodes AS (
    SELECT id, last(node_type ORDER BY turn, step) AS node_type
    FROM (SELECT turn, 1 AS step, author AS id, 'author' AS node_type FROM quotes
        UNION ALL SELECT turn, 2, text, 'quote' FROM quotes
        UNION ALL SELECT turn, 3, tag, 'tag' FROM tagged)
    GROUP BY id
)
SELECT 'node' AS element, id AS src, '' AS dst, node_type AS label FROM nodes
UNION ALL SELECT 'edge', src, dst, relation FROM edges
