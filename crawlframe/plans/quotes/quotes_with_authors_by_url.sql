-- Quotes with the details cached for their own author address.
WITH quotes AS (
    SELECT * REPLACE (coalesce(author_name, '') AS author_name, coalesce(author_url, '') AS author_url)
    FROM quote_records
)
SELECT q.quote_id, q.text, q.author_name, q.author_url, q.tags,
    {'bio': coalesce(c.details.bio, ''), 'born_date': coalesce(c.details.born_date, ''),
        'born_location': coalesce(c.details.born_location, ''), 'death_date': coalesce(c.details.death_date, '')}
    AS author_details
FROM quotes q LEFT JOIN author_cache c ON c.author_url = nullif(q.author_url, '')
