-- The latest fetch of every shop url.
SELECT url, host, fetch_id, fetched_at, status, html FROM shop_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
