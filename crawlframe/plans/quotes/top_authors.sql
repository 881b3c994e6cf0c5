-- The ten most quoted authors.
WITH quotes AS (
    SELECT * REPLACE (coalesce(author_name, '') AS author_name, coalesce(author_url, '') AS author_url)
    FROM quote_records
)
SELECT row_number() OVER (ORDER BY count(*) DESC, min((scraped_at, quote_id)))::INT AS place,
    author_name, count(*) AS quotes
FROM quotes GROUP BY author_name QUALIFY place <= 10
