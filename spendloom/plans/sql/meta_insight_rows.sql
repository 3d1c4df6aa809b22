-- The typed rows of good Meta pulls.
SELECT pull_id, row_no, account_id, resource, metric_date, coalesce(item ->> 'campaign_id', '') AS campaign_id,
    coalesce(item ->> 'campaign_name', '') AS campaign_name, coalesce(item ->> 'adset_id', '') AS adset_id,
    coalesce(item ->> 'adset_name', '') AS adset_name, spend::DOUBLE AS spend, clicks, impressions,
    conversions::DOUBLE AS conversions, conversion_value::DOUBLE AS conversion_value
FROM good_rows
WHERE platform = 'meta'
