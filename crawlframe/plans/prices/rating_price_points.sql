-- The distinct points of the plot of price against rating.
SELECT rating, price, category, title, count(*) AS books
FROM book_listings WHERE rating IS NOT NULL AND isfinite(price) GROUP BY ALL
