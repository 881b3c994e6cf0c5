-- The ten most expensive categories of each shop's latest run.
WITH listings AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
),
latest AS (
    SELECT shop, run_id FROM listings
    QUALIFY row_number() OVER (PARTITION BY shop ORDER BY scraped_at DESC, listing_id DESC) = 1
)
SELECT shop, row_number() OVER (PARTITION BY shop ORDER BY round(avg(price), 6) DESC, category)::INT AS place,
    run_id, category, count(*) AS nb_livres, avg(price) AS prix_moyen
FROM listings JOIN latest USING (shop, run_id)
WHERE category IS NOT NULL AND price IS NOT NULL
GROUP BY shop, run_id, category
QUALIFY place <= 10
