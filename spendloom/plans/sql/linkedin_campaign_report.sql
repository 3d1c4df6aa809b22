-- Each LinkedIn account's campaigns under its own totals.
WITH accounts AS (
    SELECT t.*, p.pull_id AS campaign_pull, t.conversions_supported OR p.conversions_supported AS converts
    FROM account_totals t JOIN monthly_pulls p USING (platform, account_id, range_start, range_end)
    WHERE platform = 'linkedin' AND p.resource = 'campaign'
)
SELECT account_id, 0::BIGINT AS position, 'account' AS entity_level, account_id AS id, '' AS name, '' AS status,
    '' AS campaign_group_id, '' AS campaign_group_name, spend::DOUBLE AS spend, clicks, impressions,
    if(converts, conversions, 0)::DOUBLE AS conversions, if(converts, conversion_value, 0)::DOUBLE AS conversion_value,
    (SELECT count(*) FROM linkedin_credits WHERE pull_id = campaign_pull) AS child_count
FROM accounts
UNION ALL
SELECT c.account_id, row_number() OVER (PARTITION BY c.account_id ORDER BY c.id), 'campaign', c.id,
    coalesce(r.name, ''),
    coalesce(r.status, ''), coalesce(r.parent_id, ''), coalesce(g.name, ''), c.spend::DOUBLE, c.clicks, c.impressions,
    if(converts, c.conversions, 0)::DOUBLE, NULL, NULL
FROM accounts JOIN linkedin_credits c ON c.pull_id = campaign_pull
    LEFT JOIN linkedin_entity_records r ON (r.account_id, r.kind, r.id) = (c.account_id, 'campaign', c.id)
    LEFT JOIN linkedin_entity_records g ON (g.account_id, g.kind, g.id) = (c.account_id, 'campaign_group', r.parent_id)
