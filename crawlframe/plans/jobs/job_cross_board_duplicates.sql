-- Jobs on several boards, ignoring case and padding.
WITH folded AS (
    SELECT posting_id, board, scraped_at, [p.title, p.company, p.location] AS spelling,
        lower(regexp_replace(coalesce(title, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS title,
        lower(regexp_replace(coalesce(company, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS company,
        lower(regexp_replace(coalesce(location, ''), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS location
    FROM job_postings p
)
SELECT title, company, location, count(DISTINCT board) AS boards, count(DISTINCT posting_id) AS postings,
    count(DISTINCT spelling) AS spellings, first(posting_id ORDER BY scraped_at, posting_id) AS first_posting_id
FROM folded WHERE title <> '' AND company <> ''
GROUP BY title, company, location HAVING boards > 1
