-- Each run's categories, placed by mean price.
WITH listings AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
),
categories AS (
    SELECT run_id, category,
        count(price) AS nb_livres, avg(price) AS prix_moyen, min(price) AS prix_min, max(price) AS prix_max,
        CASE WHEN sum(rating) FILTER (price IS NOT NULL) > 0
            THEN sum(price * rating) / sum(rating) FILTER (price IS NOT NULL) ELSE 0 END AS prix_moyen_pondere
    FROM listings WHERE category IS NOT NULL GROUP BY run_id, category
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round(prix_moyen, 6) DESC NULLS LAST, category)::INT AS place
FROM categories
