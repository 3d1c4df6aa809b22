-- What each batch writes, inserts and updates.
WITH merged AS (
    SELECT batch_id, (source, account_id, metric_date) AS day_key,
        stored.id IS NULL AND rank() OVER (
            PARTITION BY source, account_id, metric_date ORDER BY batch_received_at, batch_id) = 1 AS is_new
    FROM judged_batch_rows LEFT JOIN metrics_daily AS stored USING (source, account_id, metric_date)
    WHERE accepted AND verdict = 'ok' AND source != 'ga4'
)
SELECT batch_id, accepted, count(is_new) AS written, count(DISTINCT day_key) FILTER (is_new) AS inserted,
    count(DISTINCT day_key) FILTER (NOT is_new) AS updated
FROM (SELECT DISTINCT batch_id, accepted FROM judged_batch_rows) LEFT JOIN merged USING (batch_id)
GROUP BY ALL
