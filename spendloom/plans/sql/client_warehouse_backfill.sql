-- All winning days in each destination that names their account.
SELECT DISTINCT project, dataset, winning_days.* EXCLUDE (pull_id)
FROM sync_client_targets JOIN winning_days USING (platform, account_id)
