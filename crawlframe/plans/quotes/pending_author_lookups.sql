-- Author addresses that aren't cached.
SELECT author_url, count(*) AS quotes, first(quote_id ORDER BY scraped_at, quote_id) AS first_quote_id,
    first(author_name ORDER BY scraped_at, quote_id) AS author_name
FROM quote_records ANTI JOIN author_cache USING (author_url)
WHERE author_url <> '' GROUP BY author_url
