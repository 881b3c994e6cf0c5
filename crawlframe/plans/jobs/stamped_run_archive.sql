-- Every posting with the stamped folder of its run.
SELECT 'jobs_' || coalesce(strftime(make_timestamp(epoch_us(started_at)), '%Y%m%d_%H%M%S'), 'unknown') AS folder,
    posting_id, title, company, location, date_posted, apply_url, description
FROM job_postings LEFT JOIN crawl_runs USING (run_id)
