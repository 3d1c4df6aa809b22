-- The first page of the last 30 days.
SELECT * FROM stored_days SEMI JOIN last_30_days USING (metric_date) ORDER BY metric_date, source, account_id LIMIT 5000
