-- Each client's last 30 days per platform and across platforms.
WITH recent AS (
    SELECT *, source AS platform FROM paid_days SEMI JOIN last_30_days USING (metric_date)
), totals AS (
    SELECT client_key, coalesce(platform, 'all') AS platform, coalesce(sum(spend), 0)::DOUBLE AS spend,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(conversions), 0)::DOUBLE AS conversions,
        coalesce(sum(conversion_value), 0)::DOUBLE AS conversion_value
    FROM sync_client_targets LEFT JOIN recent USING (platform, account_id)
    WHERE account_id IS NOT NULL
    GROUP BY client_key, ROLLUP (platform)
)
SELECT t.*, coalesce(t.clicks / nullif(t.impressions, 0), 0) AS ctr,
    t.spend / nullif(t.conversions, 0) AS cost_per_conversion,
    t.conversion_value / nullif(t.spend, 0) AS return_on_spend,
    t.spend / nullif(overall.spend, 0) AS spend_share
FROM totals t JOIN totals overall ON overall.client_key = t.client_key AND overall.platform = 'all'
