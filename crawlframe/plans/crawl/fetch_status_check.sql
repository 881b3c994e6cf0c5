-- The current pages of each host, counted by status.
WITH fetches AS (
    SELECT 'books' AS kind, * FROM shop_pages
    UNION ALL SELECT 'jobs', * FROM board_pages
    UNION ALL SELECT 'quotes', * FROM quote_pages
),
current_pages AS (
    SELECT kind, host, status, status IS NOT DISTINCT FROM 200 AS is_ok,
        count(*) FILTER (status = 200) OVER page AS successes, count(*) OVER page AS attempts
    FROM fetches
    WINDOW page AS (PARTITION BY kind, url)
    QUALIFY row_number() OVER (PARTITION BY kind, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT kind, host, count(*) AS urls, count(*) FILTER (is_ok) AS ok,
    count(*) FILTER (status BETWEEN 400 AND 599) AS errors, count(*) FILTER (status IS NULL) AS unanswered,
    count(*) FILTER (status <> 200 AND status NOT BETWEEN 400 AND 599) AS other,
    count(*) FILTER (is_ok AND successes < attempts) AS recovered, count(*) FILTER (NOT is_ok AND successes > 0) AS lost
FROM current_pages GROUP BY kind, host
