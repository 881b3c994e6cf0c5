-- The spread of prices in each category.
WITH listings AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
)
SELECT category, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
    avg(price) AS mean_price, median(price) AS median_price
FROM listings WHERE category IS NOT NULL GROUP BY category
