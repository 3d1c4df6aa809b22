-- The typed rows of good Google pulls.
SELECT pull_id, row_no, account_id, resource, metric_date, item ->> '$.campaign.id' AS campaign_id,
    item ->> '$.campaign.name' AS campaign_name, item ->> '$.customer.descriptive_name' AS descriptive_name,
    cost_micros,
    spend::DOUBLE AS spend, clicks, impressions, conversions::DOUBLE AS conversions,
    conversion_value::DOUBLE AS conversion_value
FROM good_rows
WHERE platform = 'google'
