-- GA4's rows of the unified table after its sync.
SELECT * EXCLUDE (source)
FROM stored_days ANTI JOIN site_series USING (source, account_id, metric_date)
WHERE source = 'ga4'
UNION ALL
SELECT * EXCLUDE (source), TIMESTAMP '2024-03-15 20:00:00' FROM site_series
