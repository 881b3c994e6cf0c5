-- Books in twenty equal-width price bins.
WITH prices AS (
    SELECT price FROM book_listings WHERE isfinite(price)
),
bounds AS (
    SELECT min(price) - if(min(price) = max(price), 0.5, 0) AS low,
        max(price) + if(min(price) = max(price), 0.5, 0) AS high
    FROM prices HAVING count(*) > 0
),
bins AS (
    SELECT unnest(range(1, 21))::INT AS bin, low, high FROM bounds
)
SELECT bin, low + (bin - 1) * (high - low) / 20 AS lo, if(bin = 20, high, low + bin * (high - low) / 20) AS hi,
    (SELECT count(*) FROM prices WHERE least(1 + floor(20 * (price - low) / (high - low)), 20) = bin) AS books
FROM bins
