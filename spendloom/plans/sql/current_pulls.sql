-- The latest good pull of each request.
SELECT *
FROM good_pulls
QUALIFY row_number() OVER (
    PARTITION BY platform, resource, account_id, range_start, range_end ORDER BY fetched_at DESC, pull_id DESC) = 1
