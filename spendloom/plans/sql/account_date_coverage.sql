-- The span of days stored for every stored or registered account.
WITH accounts AS (
    SELECT source, account_id FROM metrics_daily
    UNION SELECT platform, account_id FROM sync_client_targets WHERE account_id IS NOT NULL
    UNION SELECT 'ga4', account_id FROM event_property_targets
)
SELECT source, account_id, min(metric_date) AS min_date, max(metric_date) AS max_date, count(id) AS day_count
FROM accounts LEFT JOIN metrics_daily USING (source, account_id)
GROUP BY ALL
