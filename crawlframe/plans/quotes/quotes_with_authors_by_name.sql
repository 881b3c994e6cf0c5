-- Quotes with the details found at the first address of their author's name.
WITH quotes AS (
    SELECT * REPLACE (coalesce(author_name, '') AS author_name, coalesce(author_url, '') AS author_url)
    FROM quote_records
),
lookups AS (
    SELECT * FROM quotes WHERE author_url <> ''
    QUALIFY row_number() OVER (PARTITION BY author_name ORDER BY scraped_at, quote_id) = 1
)
SELECT q.quote_id, q.text, q.author_name, q.author_url, q.tags,
    CASE WHEN q.scraped_at > l.scraped_at OR (q.scraped_at = l.scraped_at AND q.quote_id >= l.quote_id) THEN
        {'bio': coalesce(c.details.bio, ''), 'born_date': coalesce(c.details.born_date, ''),
        'born_location': coalesce(c.details.born_location, ''), 'death_date': coalesce(c.details.death_date, '')}
    END AS author_details
FROM quotes q
LEFT JOIN lookups l ON l.author_name = q.author_name
LEFT JOIN author_cache c ON c.author_url = l.author_url
