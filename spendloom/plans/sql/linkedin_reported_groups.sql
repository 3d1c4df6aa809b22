-- The groups of every group report.
WITH credited AS (
    SELECT c.account_id, c.range_start, c.range_end, coalesce(nullif(r.parent_id, ''), c.id) AS id,
        sum(c.spend) AS spend, sum(c.clicks)::BIGINT AS clicks, sum(c.impressions)::BIGINT AS impressions,
        sum(if(converts OR c.conversions_supported, c.conversions, 0)) AS conversions
    FROM linkedin_group_accounts JOIN linkedin_credits c ON c.pull_id = child_pull
        LEFT JOIN linkedin_entity_records r ON (r.account_id, r.kind, r.id) = (c.account_id, c.resource, c.id)
    GROUP BY ALL
)
SELECT c.*, coalesce(g.name, '') AS name, coalesce(g.status, '') AS status
FROM credited c
    LEFT JOIN linkedin_entity_records g ON (g.account_id, g.kind, g.id) = (c.account_id, 'campaign_group', c.id)
