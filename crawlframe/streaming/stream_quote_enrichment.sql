-- Quotes with their cached author details and the outcome of the lookup.
SELECT q.quote_id, q.text, q.author_name, q.author_url, q.tags,
    CASE WHEN c.author_url IS NOT NULL THEN 'hit' WHEN q.author_url <> '' THEN 'miss' ELSE 'no_url' END AS lookup,
    {'bio': coalesce(c.details.bio, ''), 'born_date': coalesce(c.details.born_date, ''),
        'born_location': coalesce(c.details.born_location, ''), 'death_date': coalesce(c.details.death_date, '')}
    AS author_details
FROM quote_records q LEFT JOIN author_cache c ON c.author_url = nullif(q.author_url, '')
