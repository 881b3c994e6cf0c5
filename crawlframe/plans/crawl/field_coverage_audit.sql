WITH flags AS (
    SELECT 'books' AS kind, shop AS host, run_id, listing_id AS id,
           unnest(['title', 'price', 'rating', 'stock', 'category', 'detail_url']) AS field,
           unnest([title <> '', isfinite(price), rating <> 0, stock <> 0, category <> '', detail_url <> ''])
               AS has_value
    FROM book_listings
    UNION
    SELECT 'jobs', board, run_id, posting_id,
           unnest(['title', 'company', 'location', 'date_posted', 'apply_url', 'description']),
           unnest([title, company, location, date_posted, apply_url, description]) <> ''
    FROM job_postings
    UNION
    SELECT 'quotes', site, run_id, quote_id,
           unnest(['text', 'author_name', 'author_url', 'tags']),
           unnest([text <> '', author_name <> '', author_url <> '', len(tags) > 0])
    FROM quote_records
), crawls AS (
    SELECT kind, host, run_id, field, count(*) AS records, count(*) FILTER (has_value) AS filled FROM flags GROUP BY ALL
)
SELECT *, filled = 0 AS blank,
       (SELECT max(run_id) FROM crawls AS earlier
        WHERE earlier.kind = crawls.kind AND earlier.host = crawls.host AND earlier.field = crawls.field
          AND earlier.run_id < crawls.run_id AND earlier.filled > 0) AS last_filled_run_id
FROM crawls
