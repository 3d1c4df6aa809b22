-- Every campaign of each client with its last 30 days.
WITH reported AS (
    SELECT 'google' AS platform, account_id, campaign_id, campaign_name, DATE '2024-03-15' - metric_date AS precedence,
        spend, clicks, impressions, conversions
    FROM campaign_daily_load SEMI JOIN last_30_days USING (metric_date)
    UNION ALL
    SELECT 'meta', account_id, id, name, position, spend, clicks, impressions, conversions
    FROM meta_campaign_report
    WHERE position > 0
    UNION ALL
    SELECT 'linkedin', account_id, id, name, position, spend, clicks, impressions, conversions
    FROM linkedin_campaign_report
    WHERE position > 0
)
SELECT client_key, platform, campaign_id, arg_min(coalesce(campaign_name, ''), precedence) AS campaign_name,
    sum(spend::DECIMAL(28, 6))::DOUBLE AS spend, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    sum(conversions::DECIMAL(28, 6))::DOUBLE AS conversions
FROM sync_client_targets JOIN reported USING (platform, account_id)
WHERE campaign_id != ''
GROUP BY ALL
