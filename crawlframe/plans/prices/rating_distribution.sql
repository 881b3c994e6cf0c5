-- Books per run and rating.
SELECT run_id, rating, count(*) AS books, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM book_listings WHERE rating IS NOT NULL GROUP BY run_id, rating
