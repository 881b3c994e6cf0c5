-- Listings priced above 50.
SELECT listing_id, run_id, shop, title, price, rating FROM book_listings WHERE isfinite(price) AND price > 50
