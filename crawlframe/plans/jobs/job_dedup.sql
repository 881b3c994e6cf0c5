-- The first posting of every job.
SELECT posting_id, board, scraped_at, title, company, location, date_posted, apply_url, description
FROM job_postings
QUALIFY row_number() OVER (PARTITION BY title, company, location ORDER BY scraped_at, posting_id) = 1
