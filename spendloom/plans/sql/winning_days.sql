-- Each account day as the latest good pull that covers it states it.
SELECT *
FROM pull_series
QUALIFY row_number() OVER (PARTITION BY platform, account_id, metric_date ORDER BY synced_at DESC, pull_id DESC) = 1
