-- What changed between consecutive runs of each shop.
WITH listings AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
),
books AS (
    SELECT * FROM listings WHERE detail_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop, run_id, detail_url ORDER BY scraped_at DESC, listing_id DESC) = 1
),
runs AS (
    SELECT shop, run_id, count(*) AS size,
        lag(run_id) OVER in_turn AS previous_run_id, lag(count(*)) OVER in_turn AS previous_size
    FROM books GROUP BY shop, run_id
    WINDOW in_turn AS (PARTITION BY shop ORDER BY run_id)
)
SELECT r.shop, r.run_id, r.previous_run_id,
    r.size - count(was.shop) AS added, r.previous_size - count(was.shop) AS removed, count(was.shop) AS kept,
    count(*) FILTER (was.price <> b.price) AS repriced,
    count(*) FILTER (was.stock > 0 AND b.stock = 0) AS sold_out,
    count(*) FILTER (was.stock = 0 AND b.stock > 0) AS restocked
FROM runs r
JOIN books b ON b.shop = r.shop AND b.run_id = r.run_id
LEFT JOIN books was ON was.shop = r.shop AND was.run_id = r.previous_run_id AND was.detail_url = b.detail_url
WHERE r.previous_run_id IS NOT NULL
GROUP BY r.shop, r.run_id, r.previous_run_id, r.size, r.previous_size
