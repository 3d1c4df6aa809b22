-- The outcome for each account of every logged multi-account search.
WITH asked AS (
    SELECT request_id, generate_subscripts(ids, 1) AS position,
        replace(trim(coalesce(unnest(ids), ''), :white_space), '-', '') AS account_id
    FROM (SELECT *, json_extract_string(arguments, '$.customer_ids[*]') AS ids FROM readable_requests)
    WHERE route = 'google_ads.search_many'
), attempts AS (
    SELECT *
    FROM latest_pulls
    WHERE platform = 'google' AND resource = 'daily' AND range_start = '2024-03-09' AND range_end = '2024-03-15'
)
SELECT request_id, position, account_id, if(verdict = 'good', 'ok', 'error') AS status,
    coalesce(row_count, 0) AS row_count,
    CASE WHEN status = 'error' THEN coalesce(message, 'No pull has landed for this date range') END AS error,
    count(*) OVER request AS requested_count, count(*) FILTER (status = 'ok') OVER request AS success_count,
    count(*) FILTER (status = 'error') OVER request AS failure_count
FROM asked LEFT JOIN attempts USING (account_id)
WINDOW request AS (PARTITION BY request_id)
