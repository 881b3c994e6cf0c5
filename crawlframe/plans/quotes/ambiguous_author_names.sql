-- Names that come with several author addresses.
WITH quotes AS (
    SELECT * REPLACE (coalesce(author_name, '') AS author_name, coalesce(author_url, '') AS author_url)
    FROM quote_records
),
addressed AS (
    SELECT *, first(author_url) OVER (PARTITION BY author_name ORDER BY scraped_at, quote_id) AS first_url
    FROM quotes WHERE author_url <> ''
)
SELECT author_name, count(DISTINCT author_url) AS urls, first_url, count(*) AS quotes,
    count(*) FILTER (author_url <> first_url) AS quotes_elsewhere
FROM addressed GROUP BY author_name, first_url HAVING urls > 1
