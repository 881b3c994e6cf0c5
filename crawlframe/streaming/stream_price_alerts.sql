-- The first listing above 50 of each book in each run.
SELECT run_id, detail_url, listing_id, shop, scraped_at, title, price, rating
FROM book_listings WHERE detail_url IS NOT NULL AND isfinite(price) AND price > 50
QUALIFY row_number() OVER (PARTITION BY run_id, detail_url ORDER BY scraped_at, listing_id) = 1
