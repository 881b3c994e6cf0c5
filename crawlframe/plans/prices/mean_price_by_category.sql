-- Mean price per shop and category.
WITH listings AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
)
SELECT shop, category, count(price) AS priced, avg(price) AS mean_price
FROM listings WHERE category IS NOT NULL GROUP BY shop, category
