-- The unified table before any job has run, as jobs deliver it.
SELECT source, account_id, metric_date, spend::DOUBLE AS spend, clicks, impressions, conversions::DOUBLE AS conversions,
    conversion_value::DOUBLE AS conversion_value, synced_at::TIMESTAMP AS synced_at
FROM metrics_daily
