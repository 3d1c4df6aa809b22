-- The latest attempt at each request, with the message that explains a failure.
SELECT *, coalesce(nullif(error, ''), 'The latest pull was set aside: ' || verdict) AS message
FROM validate_pulls
QUALIFY row_number() OVER (
    PARTITION BY platform, resource, account_id, range_start, range_end ORDER BY fetched_at DESC, pull_id DESC) = 1
