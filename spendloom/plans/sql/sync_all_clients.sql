-- The outcome of the daily sync for each client and platform.
WITH attempts AS (
    SELECT * FROM latest_pulls WHERE resource = 'daily' AND range_start = '2024-03-09' AND range_end = '2024-03-15'
), totals AS (
    SELECT pull_id, count(*) AS days, sum(spend::DECIMAL(28, 6))::DOUBLE AS spend FROM pull_series GROUP BY ALL
)
SELECT client_key, platform, project, dataset, account_id,
    CASE WHEN account_id IS NULL THEN 'skipped' WHEN verdict = 'good' THEN 'synced' ELSE 'failed' END AS outcome,
    coalesce(days, 0) AS days_synced, spend,
    CASE WHEN outcome = 'failed' THEN left(coalesce(message, 'No pull has landed for this date range'), 500) END
        AS error
FROM sync_client_targets LEFT JOIN attempts USING (platform, account_id) LEFT JOIN totals USING (pull_id)
