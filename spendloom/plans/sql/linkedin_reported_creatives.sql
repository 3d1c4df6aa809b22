-- The creatives of every current creative pull, with their campaign and group.
SELECT pull_id, c.account_id, c.id, coalesce(nullif(r.name, ''), r.intended_status, '') AS name,
    coalesce(nullif(r.intended_status, ''), r.status, '') AS status, coalesce(r.parent_id, '') AS campaign_id,
    coalesce(p.name, '') AS campaign_name, coalesce(p.parent_id, '') AS campaign_group_id,
    coalesce(g.name, '') AS campaign_group_name, spend, clicks, impressions,
    if(conversions_supported, conversions, 0) AS conversions
FROM linkedin_credits c
    LEFT JOIN linkedin_entity_records r ON (r.account_id, r.kind, r.id) = (c.account_id, 'creative', c.id)
    LEFT JOIN linkedin_entity_records p ON (p.account_id, p.kind, p.id) = (c.account_id, 'campaign', r.parent_id)
    LEFT JOIN linkedin_entity_records g ON (g.account_id, g.kind, g.id) = (c.account_id, 'campaign_group', p.parent_id)
WHERE resource = 'creative'
