-- The ad platforms' stored days, replaced by winning days that are no older.
WITH candidates AS (
    SELECT *, false AS pulled FROM stored_days WHERE source IN ('google', 'meta', 'linkedin')
    UNION ALL
    SELECT * EXCLUDE (pull_id), true FROM winning_days
)
SELECT * EXCLUDE (pulled)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY source, account_id, metric_date ORDER BY synced_at DESC, pulled DESC) = 1
