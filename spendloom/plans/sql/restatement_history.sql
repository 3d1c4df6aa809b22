-- Every version of each account day.
WITH changes AS (
    SELECT *, (spend, clicks, impressions, conversions, conversion_value) AS figures
    FROM pull_series
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY platform, account_id, metric_date ORDER BY synced_at, pull_id)
)
SELECT platform, account_id, metric_date, row_number() OVER in_order AS version, pull_id, spend, clicks, impressions,
    conversions, conversion_value, synced_at AS valid_from, lead(synced_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY platform, account_id, metric_date ORDER BY synced_at, pull_id)
