-- Each Meta account's ad sets under their summed totals.
WITH pulls AS (
    SELECT pull_id, account_id FROM monthly_pulls WHERE platform = 'meta' AND resource = 'adset'
)
SELECT account_id, 0::BIGINT AS position, 'account' AS entity_level, account_id AS id, '' AS name, '' AS status,
    '' AS campaign_id, '' AS campaign_name, coalesce(sum(spend), 0)::DOUBLE AS spend,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(conversions), 0)::DOUBLE AS conversions,
    coalesce(sum(conversion_value), 0)::DOUBLE AS conversion_value,
    count(row_no) AS child_count
FROM pulls LEFT JOIN item_measures USING (pull_id)
GROUP BY account_id
UNION ALL
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, row_no), 'adset', adset_id,
    adset_name,
    '', campaign_id, campaign_name, spend, clicks, impressions, conversions, conversion_value, NULL
FROM meta_insight_rows SEMI JOIN pulls USING (pull_id)
