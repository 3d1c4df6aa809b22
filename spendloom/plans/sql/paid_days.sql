-- The ad platforms' rows of the unified table.
SELECT *, date_trunc('month', metric_date)::DATE AS month
FROM metrics_daily
WHERE source IN ('google', 'meta', 'linkedin')
