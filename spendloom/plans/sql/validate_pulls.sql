-- The verdict on each pull.
WITH landed AS (
    SELECT pull_id, count(*) AS pages, bool_or(status != 'ok') AS failed, list(page_no) AS page_numbers,
        bool_or(items IS NULL) AS malformed, arg_min_null(error, page_no) FILTER (status != 'ok') AS error,
        sum(len(items))::BIGINT AS items
    FROM page_items
    GROUP BY pull_id
), measured AS (
    SELECT pull_id, bool_and(readable) AS readable FROM item_measures GROUP BY pull_id
)
SELECT pull_id, platform, resource, account_id, range_start, range_end, fetched_at, pages,
    CASE
        WHEN failed THEN 'failed'
        WHEN NOT list_has_all(page_numbers, range(1, page_count + 1)) THEN 'incomplete'
        WHEN malformed THEN 'malformed'
        WHEN NOT readable THEN 'bad_measure'
        ELSE 'good'
    END AS verdict,
    error, CASE WHEN verdict = 'good' THEN items END AS row_count
FROM pull_requests JOIN landed USING (pull_id) LEFT JOIN measured USING (pull_id)
