-- Mean price per run and rating.
WITH listings AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
)
SELECT run_id, rating, count(price) AS priced, avg(price) AS mean_price
FROM listings WHERE rating IS NOT NULL GROUP BY run_id, rating
