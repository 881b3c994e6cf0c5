-- Distinct jobs per location and per contract type.
WITH jobs AS (
    SELECT * FROM job_postings
    QUALIFY row_number() OVER (PARTITION BY title, company, location ORDER BY scraped_at, posting_id) = 1
),
labelled AS (
    SELECT scraped_at, posting_id, 'location' AS dimension, coalesce(location, 'Unknown') AS label FROM jobs
    UNION ALL
    SELECT scraped_at, posting_id, 'contract_type',
        CASE WHEN contains(lower(description), 'full-time') THEN 'Full-Time'
            WHEN contains(lower(description), 'part-time') THEN 'Part-Time'
            WHEN contains(lower(description), 'contract') THEN 'Contract' ELSE 'Unknown' END
    FROM jobs
)
SELECT dimension, label, count(*) AS jobs,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, min((scraped_at, posting_id)))::INT AS place
FROM labelled GROUP BY dimension, label
