-- Every posting, cleaned.
SELECT posting_id, coalesce(title, '') AS title, coalesce(company, '') AS company,
    coalesce(location, 'Unknown') AS location,
    nullif(regexp_extract(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS date_posted,
    CASE WHEN regexp_matches(apply_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]') THEN apply_url END AS apply_url,
    coalesce(description, '') AS description,
    CASE WHEN contains(lower(description), 'full-time') THEN 'Full-Time'
        WHEN contains(lower(description), 'part-time') THEN 'Part-Time'
        WHEN contains(lower(description), 'contract') THEN 'Contract' ELSE 'Unknown' END AS contract_type
FROM job_postings
