-- Each run of missing days.
WITH days AS (
    SELECT source, account_id,
        min(metric_date) + unnest(range(DATE '2024-03-15' - min(metric_date) + 1))::INT AS metric_date
    FROM metrics_daily
    GROUP BY source, account_id
), missing AS (
    SELECT *, metric_date - row_number() OVER (PARTITION BY source, account_id ORDER BY metric_date)::INT AS run
    FROM days ANTI JOIN metrics_daily USING (source, account_id, metric_date)
)
SELECT source, account_id, min(metric_date) AS gap_start, max(metric_date) AS gap_end, count(*) AS missing_days,
    CASE
        WHEN gap_start >= '2024-03-09' THEN 'LAST_7_DAYS'
        WHEN gap_start >= '2024-02-15' THEN 'LAST_30_DAYS'
        WHEN gap_start >= '2023-12-17' THEN 'LAST_90_DAYS'
        WHEN gap_start >= '2023-09-18' THEN 'LAST_180_DAYS'
    END AS preset
FROM missing
GROUP BY source, account_id, run
