-- Each LinkedIn account's creatives under their summed totals.
SELECT account_id, 0::BIGINT AS position, 'account' AS entity_level, account_id AS id, '' AS name, '' AS status,
    '' AS campaign_id, '' AS campaign_name, '' AS campaign_group_id, '' AS campaign_group_name,
    coalesce(sum(spend), 0)::DOUBLE AS spend, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(conversions), 0)::DOUBLE AS conversions,
    count(c.id) AS child_count
FROM monthly_pulls LEFT JOIN linkedin_reported_creatives c USING (pull_id, account_id)
WHERE platform = 'linkedin' AND resource = 'creative'
GROUP BY account_id
UNION ALL
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY id), 'creative', id, name, status, campaign_id,
    campaign_name, campaign_group_id, campaign_group_name, spend::DOUBLE, clicks, impressions, conversions::DOUBLE, NULL
FROM linkedin_reported_creatives SEMI JOIN monthly_pulls USING (pull_id)
