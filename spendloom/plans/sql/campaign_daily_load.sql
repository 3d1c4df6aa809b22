-- Google's winning days, split by campaign.
SELECT r.account_id, coalesce(campaign_id, '') AS campaign_id,
    arg_max(campaign_name, row_no) FILTER (campaign_name != '') AS campaign_name, metric_date,
    sum(r.spend::DECIMAL(28, 6))::DOUBLE AS spend, sum(r.clicks)::BIGINT AS clicks,
    sum(r.impressions)::BIGINT AS impressions, sum(r.conversions::DECIMAL(28, 6))::DOUBLE AS conversions,
    sum(r.conversion_value::DECIMAL(28, 6))::DOUBLE AS conversion_value, synced_at
FROM google_report_rows r JOIN winning_days USING (pull_id, metric_date)
GROUP BY ALL
