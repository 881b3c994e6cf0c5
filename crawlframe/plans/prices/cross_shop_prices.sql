-- The latest offers for titles that several shops sell.
WITH offers AS (
    SELECT * FROM book_listings WHERE title <> '' AND isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY title, shop ORDER BY scraped_at DESC, listing_id DESC) = 1
)
SELECT title, count(*) AS shops, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
    first(shop ORDER BY price, shop) AS cheapest_shop
FROM offers GROUP BY title HAVING count(*) > 1
