-- One account and destination per client and ad platform.
WITH entries AS (
    SELECT * REPLACE (lower(trim(client_key, :white_space)) AS client_key)
    FROM sync_registry
    QUALIFY row_number() OVER (PARTITION BY lower(trim(client_key, :white_space)) ORDER BY entry_no DESC) = 1
), typed AS (
    SELECT client_key, platform, default_dataset, label, coalesce(nullif(bq_project_id, ''), project) AS project,
        dataset, account
    FROM entries, LATERAL (VALUES
        ('google', bq_dataset_google, 'warehouse_google_ads', google_ads_customer_id),
        ('meta', bq_dataset_meta, 'warehouse_meta', meta_account_id),
        ('linkedin', bq_dataset_linkedin, 'warehouse_linkedin', linkedin_account_id)
    ) AS settings(platform, dataset, default_dataset, account)
), tidied AS (
    SELECT client_key, platform, default_dataset,
        nullif(trim(regexp_replace(trim(COLUMNS('^(label|project|dataset|account)$'), :white_space),
            '(?s)^(?:"(.*)"|''(.*)'')$', '\1\2'), :white_space), '')
    FROM typed
)
SELECT client_key, platform, coalesce(label, client_key) AS label, coalesce(project, 'agency-main') AS project,
    coalesce(dataset, default_dataset) AS dataset,
    nullif(CASE platform
        WHEN 'google' THEN replace(account, '-', '')
        WHEN 'meta' THEN split_part(trim(regexp_replace(account, '(?i)^act_', ''), :white_space), ':', -1)
        ELSE split_part(account, ':', -1)
    END, '') AS account_id
FROM tidied
