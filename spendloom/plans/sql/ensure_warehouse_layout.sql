-- The two tables of every destination.
SELECT project, dataset, table_name,
    ['account_id'] || extra_columns
        || ['metric_date', 'spend', 'clicks', 'impressions', 'conversions', 'conversion_value', 'synced_at']
        AS column_names,
    'metric_date' AS partition_column, ['account_id'] || extra_columns[:1] AS cluster_columns,
    count(DISTINCT client_key) AS client_count
FROM sync_client_targets, (VALUES
    ('metrics_account_daily', []),
    ('metrics_campaign_daily', ['campaign_id', 'campaign_name'])
) AS tables(table_name, extra_columns)
GROUP BY ALL
