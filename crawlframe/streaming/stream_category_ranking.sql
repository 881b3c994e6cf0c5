-- Prices per UTC day and category.
WITH listings AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
)
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day, category,
    count(price) AS nb_livres, avg(price) AS prix_moyen, min(price) AS prix_min, max(price) AS prix_max,
    CASE WHEN sum(rating) FILTER (price IS NOT NULL) > 0
        THEN sum(price * rating) / sum(rating) FILTER (price IS NOT NULL) ELSE 0 END AS prix_moyen_pondere
FROM listings WHERE category IS NOT NULL GROUP BY scrape_day, category
