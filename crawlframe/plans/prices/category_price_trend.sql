-- Each category's prices from run to run.
WITH books AS (
    SELECT * FROM book_listings WHERE detail_url IS NOT NULL AND category IS NOT NULL AND isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY run_id, detail_url ORDER BY scraped_at DESC, listing_id DESC) = 1
),
runs AS (
    SELECT category, run_id, lag(run_id) OVER (PARTITION BY category ORDER BY run_id) AS previous_run_id
    FROM books GROUP BY category, run_id
)
SELECT r.category, r.run_id, count(*) AS books, avg(b.price) AS mean_price, r.previous_run_id,
    count(was.price) AS matched, sum(b.price) FILTER (was.price IS NOT NULL) / nullif(sum(was.price), 0) AS price_ratio
FROM runs r
JOIN books b ON b.category = r.category AND b.run_id = r.run_id
LEFT JOIN books was ON was.category = r.category AND was.run_id = r.previous_run_id AND was.detail_url = b.detail_url
GROUP BY r.category, r.run_id, r.previous_run_id
