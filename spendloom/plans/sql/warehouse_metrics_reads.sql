-- The page that each logged warehouse read gets.
WITH texts AS (
    SELECT request_id, left(trim(arguments ->> 'from_date', :white_space), 10) AS from_date,
        left(trim(arguments ->> 'to_date', :white_space), 10) AS to_date,
        lower(trim(nullif(arguments ->> 'source', ''), :white_space)) AS source,
        nullif(trim(arguments ->> 'account_id', :white_space), '') AS account,
        CASE WHEN json_type(arguments, 'limit') LIKE '%BIGINT' THEN (arguments ->> 'limit')::HUGEINT ELSE 5000 END
            AS size
    FROM readable_requests
    WHERE route = 'warehouse.metrics'
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY metric_date, s.source, account_id) AS position,
    s.*
FROM texts t JOIN stored_days s ON metric_date BETWEEN try_cast(from_date AS DATE) AND try_cast(to_date AS DATE)
WHERE regexp_full_match(from_date || ' ' || to_date, '\d{4}-\d\d-\d\d \d{4}-\d\d-\d\d')
    AND (t.source IS NULL OR s.source = if(t.source IN ('google', 'ga4', 'meta'), t.source, 'linkedin'))
    AND (account IS NULL OR account_id = split_part(account, ':', -1))
QUALIFY position <= least(greatest(size, 1), 20000)
