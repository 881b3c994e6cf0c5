-- Least squares with a level per category and one slope for the rating.
WITH listings AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
),
centred AS (
    SELECT listing_id, category, rating, price, avg(price) OVER (PARTITION BY category) AS level,
        rating - avg(rating) OVER (PARTITION BY category) AS x
    FROM listings WHERE price IS NOT NULL AND rating BETWEEN 1 AND 5
),
fitted AS (
    SELECT listing_id, category, rating, price,
        level + x * coalesce(sum(x * (price - level)) OVER () / nullif(sum(x * x) OVER (), 0), 0) AS expected_price
    FROM centred
)
SELECT *, price > 1.5 * expected_price AS overpriced FROM fitted
