-- Monthly paid totals at three levels.
SELECT month,
    CASE grouping(source, account_id) WHEN 0 THEN 'account' WHEN 1 THEN 'source' ELSE 'total' END AS entity_level,
    coalesce(source, '') AS source, coalesce(account_id, '') AS account_id, sum(spend)::DOUBLE AS spend,
    sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions, sum(conversions)::DOUBLE AS conversions,
    sum(conversion_value)::DOUBLE AS conversion_value,
    count(DISTINCT (source, account_id)) FILTER (spend > 0) AS active_accounts,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr
FROM paid_days
GROUP BY month, ROLLUP (source, account_id)
