-- The edges of the graph of authors, quotes and tags.
WITH quotes AS (
    SELECT row_number() OVER (ORDER BY scraped_at, quote_id) AS turn, coalesce(author_name, '') AS author, text, tags
    FROM quote_records WHERE text IS NOT NULL
),
tagged AS (
    SELECT * FROM (SELECT turn, text, unnest(tags) AS tag FROM quotes) WHERE tag IS NOT NULL
)
SELECT src, dst, last(relation ORDER BY turn, step) AS relation
FROM (SELECT turn, 1 AS step, author AS src, text AS dst, 'wrote' AS relation FROM quotes
    UNION ALL SELECT turn, 2, text, tag, 'has_tag' FROM tagged)
GROUP BY src, dst
