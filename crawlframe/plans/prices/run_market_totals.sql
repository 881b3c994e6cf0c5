-- The headline figures of each run.
WITH listings AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
)
SELECT run_id, count(*) AS books, count(*) FILTER (stock = 0) AS out_of_stock, count(*) FILTER (price > 50) AS alerts,
    CASE WHEN count(DISTINCT rating) FILTER (price IS NOT NULL) > 1
        AND count(DISTINCT price) FILTER (rating IS NOT NULL) > 1
        THEN CASE WHEN abs(corr(rating, price)) < 1e-9 THEN 0 ELSE corr(rating, price) END END AS correlation
FROM listings GROUP BY run_id
