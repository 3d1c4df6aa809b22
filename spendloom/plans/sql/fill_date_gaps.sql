-- One row per account and each of the last 90 days.
WITH accounts AS (
    SELECT source, account_id FROM metrics_daily
    UNION SELECT platform, account_id FROM sync_client_targets WHERE account_id IS NOT NULL
), days AS (
    SELECT *, DATE '2024-03-15' - unnest(range(90))::INT AS metric_date FROM accounts
)
SELECT source, account_id, metric_date, coalesce(spend, 0) AS spend, coalesce(clicks, 0) AS clicks,
    coalesce(impressions, 0) AS impressions, coalesce(conversions, 0) AS conversions,
    coalesce(conversion_value, 0) AS conversion_value, synced_at IS NULL AS filled
FROM days LEFT JOIN stored_days USING (source, account_id, metric_date)
