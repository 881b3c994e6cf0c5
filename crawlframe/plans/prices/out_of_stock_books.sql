-- Listings with a stock of 0.
SELECT listing_id, run_id, shop, title, price, rating, stock, category, detail_url FROM book_listings WHERE stock = 0
