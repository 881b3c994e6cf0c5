-- Fetches and failures per host and UTC hour.
SELECT host, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failed, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS unanswered, failed / fetches AS failure_rate
FROM (SELECT DISTINCT fetch_id, host, fetched_at, status FROM shop_pages)
GROUP BY host, hour_start
