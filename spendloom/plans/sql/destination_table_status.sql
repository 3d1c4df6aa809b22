-- The size and date span of every account table after a backfill.
SELECT project, dataset, platform, count(metric_date) AS row_count, min(metric_date) AS min_date,
    max(metric_date) AS max_date
FROM (SELECT DISTINCT project, dataset, platform FROM sync_client_targets)
    LEFT JOIN client_warehouse_backfill USING (project, dataset, platform)
GROUP BY ALL
