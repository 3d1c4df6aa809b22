-- The report requests whose latest pull is not good.
SELECT platform, resource, account_id, range_start, range_end, verdict, count(*) OVER request AS attempts,
    fetched_at AS last_tried_at, max(fetched_at) FILTER (verdict = 'good') OVER request AS last_good_at,
    CASE platform WHEN 'meta' THEN 'act_' WHEN 'linkedin' THEN 'urn:li:sponsoredAccount:' ELSE '' END || account_id
        AS api_id
FROM validate_pulls
WHERE platform IN ('google', 'meta', 'linkedin')
WINDOW request AS (PARTITION BY platform, resource, account_id, range_start, range_end)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, pull_id DESC) = 1 AND verdict != 'good'
