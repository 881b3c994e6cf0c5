-- The periods in which each book kept its price.
WITH listings AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM book_listings
),
marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY detail_url ORDER BY scraped_at, listing_id) AS moved
    FROM listings WHERE detail_url IS NOT NULL AND price IS NOT NULL
),
versioned AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY detail_url ORDER BY scraped_at, listing_id)::INT AS version_no
    FROM marked
)
SELECT detail_url, version_no, price, lag(price) OVER versions AS previous_price,
    min(scraped_at) AS valid_from, lead(min(scraped_at)) OVER versions AS valid_to, count(*) AS sightings
FROM versioned GROUP BY detail_url, version_no, price
WINDOW versions AS (PARTITION BY detail_url ORDER BY version_no)
