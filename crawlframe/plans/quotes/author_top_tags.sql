-- The three tags on most of each author's quotes.
WITH tagged AS (
    SELECT DISTINCT * FROM (SELECT text, unnest(tags) AS tag FROM quote_records) WHERE text IS NOT NULL AND tag <> ''
)
SELECT author_name, row_number() OVER (PARTITION BY author_name ORDER BY count(*) DESC, tag)::INT AS place,
    tag, count(*) AS quotes
FROM (SELECT DISTINCT text, author_name FROM quote_records WHERE author_name <> '') JOIN tagged USING (text)
GROUP BY author_name, tag QUALIFY place <= 3
