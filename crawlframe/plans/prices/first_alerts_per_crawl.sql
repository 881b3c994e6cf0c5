-- The first ten listings priced above 50 in each run of each shop.
SELECT run_id, shop, row_number() OVER (PARTITION BY run_id, shop ORDER BY scraped_at, listing_id)::INT AS place,
    listing_id, title, price, rating
FROM (SELECT DISTINCT * FROM book_listings WHERE isfinite(price) AND price > 50)
QUALIFY place <= 10
