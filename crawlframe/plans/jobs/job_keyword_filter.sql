-- Postings that mention Python.
SELECT posting_id, title, company, location, description,
    coalesce(contains(lower(title), 'python'), false) AS in_title,
    coalesce(contains(lower(description), 'python'), false) AS in_description
FROM job_postings WHERE in_title OR in_description
