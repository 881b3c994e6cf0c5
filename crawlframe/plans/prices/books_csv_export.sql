-- The listings as CSV holds them: empty text is null.
SELECT listing_id, nullif(title, '') AS title, price, rating, stock,
    nullif(category, '') AS category, nullif(detail_url, '') AS detail_url
FROM book_listings
