-- Landed pages per platform and hour.
SELECT platform, date_trunc('hour', fetched_at::TIMESTAMP) AS hour_start, count(*) AS pages,
    count(*) FILTER (status != 'ok') AS failed_pages,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_pages,
    max(landed_at)::TIMESTAMP AS last_landed_at
FROM (SELECT DISTINCT * FROM report_pages)
GROUP BY ALL
