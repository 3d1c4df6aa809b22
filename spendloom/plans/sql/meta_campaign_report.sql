-- Each Meta account's campaigns under its own totals.
WITH accounts AS (
    SELECT t.*, p.pull_id AS campaign_pull
    FROM account_totals t JOIN monthly_pulls p USING (platform, account_id, range_start, range_end)
    WHERE platform = 'meta' AND p.resource = 'campaign'
)
SELECT account_id, 0::BIGINT AS position, 'account' AS entity_level, account_id AS id, '' AS name, '' AS status,
    spend::DOUBLE AS spend, clicks, impressions, conversions::DOUBLE AS conversions,
    conversion_value::DOUBLE AS conversion_value,
    (SELECT count(*) FROM meta_insight_rows WHERE pull_id = campaign_pull) AS child_count
FROM accounts
UNION ALL
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, row_no), 'campaign', campaign_id,
    campaign_name, '', spend, clicks, impressions, conversions, conversion_value, NULL
FROM meta_insight_rows
WHERE pull_id IN (SELECT campaign_pull FROM accounts)
