-- Pearson's r of rating and price per run and shop.
WITH listings AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
),
crawls AS (
    SELECT run_id, shop, count(rating * price) AS pairs,
        CASE WHEN count(DISTINCT rating) FILTER (price IS NOT NULL) > 1
            AND count(DISTINCT price) FILTER (rating IS NOT NULL) > 1
            THEN CASE WHEN abs(corr(rating, price)) < 1e-9 THEN 0 ELSE corr(rating, price) END END AS r
    FROM listings GROUP BY run_id, shop
)
SELECT *, printf('%.2f', r) AS label FROM crawls
