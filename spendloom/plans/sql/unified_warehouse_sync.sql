-- Each account's synced days and its coverage after the last 30 days of all four sources have been upserted.
WITH synced AS (
    SELECT source, account_id, count(*) AS days_synced, min(metric_date) AS range_start, max(metric_date) AS range_end
    FROM unified_daily_series
    GROUP BY ALL
), days AS (
    SELECT source, account_id, metric_date FROM unified_daily_series
    UNION
    SELECT source, account_id, metric_date FROM metrics_daily
)
SELECT source, account_id, days_synced, range_start, range_end, min(metric_date) AS min_date,
    max(metric_date) AS max_date, count(*) AS day_count
FROM synced JOIN days USING (source, account_id)
GROUP BY ALL
