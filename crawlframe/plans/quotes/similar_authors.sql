-- Pairs of authors with largely the same tags.
WITH tagged AS (
    SELECT DISTINCT * FROM (SELECT author_name, unnest(tags) AS tag FROM quote_records)
    WHERE author_name <> '' AND tag <> ''
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY author_name) AS size FROM tagged QUALIFY size >= 5
)
SELECT a.author_name AS author_a, b.author_name AS author_b, count(*) AS shared_tags,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.tag = b.tag AND a.author_name < b.author_name
GROUP BY a.author_name, b.author_name, a.size, b.size HAVING jaccard >= 0.5
