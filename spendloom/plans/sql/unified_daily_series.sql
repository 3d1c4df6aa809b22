-- The last 30 days of all four sources.
SELECT platform AS source, * EXCLUDE (platform, synced_at) FROM winning_days SEMI JOIN last_30_days USING (metric_date)
UNION ALL
SELECT *, NULL FROM site_series
