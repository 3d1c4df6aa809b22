-- Each reported Meta and LinkedIn account with what became of its daily series.
WITH reported AS (
    SELECT 'meta' AS platform, account_id, spend, child_count FROM meta_campaign_report WHERE position = 0
    UNION ALL
    SELECT 'linkedin', account_id, spend, child_count FROM linkedin_campaign_report WHERE position = 0
), attempts AS (
    SELECT * FROM latest_pulls WHERE resource = 'daily' AND range_start = '2024-02-15' AND range_end = '2024-03-15'
), days AS (
    SELECT platform, account_id, metric_date FROM attempts CROSS JOIN last_30_days
    UNION
    SELECT source, account_id, metric_date FROM metrics_daily
), covered AS (
    SELECT platform, account_id, 30::BIGINT AS days_synced, min(metric_date) AS min_date, max(metric_date) AS max_date,
        count(*) AS day_count
    FROM days JOIN attempts USING (platform, account_id)
    WHERE verdict = 'good'
    GROUP BY ALL
)
SELECT reported.*, days_synced IS NOT NULL AS stored, days_synced, min_date, max_date, day_count,
    CASE WHEN NOT stored THEN left(coalesce(message, 'No pull has landed for this date range'), 500) END AS error
FROM reported LEFT JOIN attempts USING (platform, account_id) LEFT JOIN covered USING (platform, account_id)
