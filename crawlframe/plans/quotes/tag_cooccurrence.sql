-- Pairs of tags that share quotes.
WITH tagged AS (
    SELECT DISTINCT * FROM (SELECT text, unnest(tags) AS tag FROM quote_records) WHERE text IS NOT NULL AND tag <> ''
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM tagged
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS quotes, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.text = b.text AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.size, b.size
