-- What a sync of the last 30 days would add and change for each account.
WITH days AS (
    SELECT source, account_id, kept.spend IS NULL AS is_new,
        landed.spend::DECIMAL(28, 6) - coalesce(kept.spend, 0) AS spend,
        landed.clicks - coalesce(kept.clicks, 0) AS clicks,
        landed.impressions - coalesce(kept.impressions, 0) AS impressions,
        landed.conversions::DECIMAL(28, 6) - coalesce(kept.conversions, 0) AS conversions,
        landed.conversion_value::DECIMAL(28, 6) - coalesce(kept.conversion_value, 0) AS conversion_value
    FROM unified_daily_series AS landed LEFT JOIN metrics_daily AS kept USING (source, account_id, metric_date)
), judged AS (
    SELECT *, spend = 0 AND clicks = 0 AND impressions = 0 AND conversions = 0 AND conversion_value = 0 AS is_same
    FROM days
)
SELECT source, account_id, count(*) FILTER (is_new) AS new_days,
    count(*) FILTER (NOT is_new AND NOT is_same) AS changed_days,
    count(*) FILTER (NOT is_new AND is_same) AS unchanged_days,
    sum(spend)::DOUBLE AS spend_change, sum(clicks)::BIGINT AS clicks_change,
    sum(impressions)::BIGINT AS impressions_change, sum(conversions)::DOUBLE AS conversions_change,
    sum(conversion_value)::DOUBLE AS conversion_value_change
FROM judged
GROUP BY ALL
