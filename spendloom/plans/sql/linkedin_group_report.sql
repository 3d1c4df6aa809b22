-- Each LinkedIn account's campaign groups under its own totals.
WITH children AS (
    SELECT * FROM linkedin_reported_groups WHERE range_start = '2024-02-15' AND range_end = '2024-03-15'
)
SELECT account_id, 0::BIGINT AS position, 'account' AS entity_level, account_id AS id, '' AS name, '' AS status,
    spend::DOUBLE AS spend, clicks, impressions, if(converts, conversions, 0)::DOUBLE AS conversions,
    if(converts, conversion_value, 0)::DOUBLE AS conversion_value,
    (SELECT count(*) FROM children WHERE account_id = a.account_id) AS child_count
FROM linkedin_group_accounts a
WHERE range_start = '2024-02-15' AND range_end = '2024-03-15'
UNION ALL
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY id), 'campaign_group', id, name, status,
    spend::DOUBLE, clicks, impressions, conversions::DOUBLE, NULL, NULL
FROM children
