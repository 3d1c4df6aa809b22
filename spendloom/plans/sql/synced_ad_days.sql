-- The unified table after the winning days of all ad platforms have been upserted.
SELECT * FROM stored_days WHERE (source, account_id, metric_date) NOT IN (
    SELECT (platform, account_id, metric_date) FROM winning_days)
UNION ALL
SELECT * EXCLUDE (pull_id) FROM winning_days
