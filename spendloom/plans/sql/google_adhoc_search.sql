-- The default search: clicks and cost of every campaign day and ad asset.
SELECT account_id, campaign_id, campaign_name, NULL AS asset_id, metric_date, clicks, cost_micros
FROM google_report_rows SEMI JOIN winning_days USING (pull_id, metric_date)
UNION ALL
SELECT replace(trim(account_id, :white_space), '-', ''), campaign.id, campaign.name, asset.id, NULL, metrics.clicks,
    metrics.cost_micros
FROM (SELECT DISTINCT * FROM google_media)
WHERE resource = 'ad_group_ad_asset_view'
