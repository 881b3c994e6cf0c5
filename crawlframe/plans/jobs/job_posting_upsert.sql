-- Every job's first posting and its sightings over all runs.
SELECT posting_id, title, company, location, date_posted, apply_url, description,
    scraped_at AS first_seen, max(scraped_at) OVER job AS last_seen,
    count(DISTINCT posting_id) OVER job AS sightings, count(DISTINCT run_id) OVER job AS runs
FROM job_postings
WINDOW job AS (PARTITION BY title, company, location)
QUALIFY row_number() OVER (PARTITION BY title, company, location ORDER BY scraped_at, posting_id) = 1
