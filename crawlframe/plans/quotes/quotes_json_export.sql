-- Quotes with their cached author details, unchanged.
SELECT quote_id, text, author_name, author_url, tags, details AS author_details
FROM quote_records LEFT JOIN author_cache USING (author_url)
