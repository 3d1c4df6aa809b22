-- One event dataset and warehouse account per client, or the default target.
WITH chosen AS (
    SELECT lower(trim(client_key, :white_space)) AS client_key, entry_no, label, account_id,
        coalesce(nullif(bq_project_id, ''), project) AS project, coalesce(nullif(bq_dataset_id, ''), dataset) AS dataset
    FROM property_registry
), tidied AS (
    SELECT client_key, entry_no,
        nullif(trim(regexp_replace(trim(COLUMNS('^(label|project|dataset|account_id)$'), :white_space),
            '(?s)^(?:"(.*)"|''(.*)'')$', '\1\2'), :white_space), '')
    FROM chosen
), registered AS (
    SELECT client_key, entry_no, coalesce(label, client_key) AS label, project, dataset,
        coalesce(account_id, regexp_replace(dataset, '^analytics_', '')) AS account_id
    FROM tidied
    WHERE project IS NOT NULL AND dataset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY entry_no DESC) = 1
)
SELECT * FROM registered
UNION ALL
SELECT 'default', NULL, 'default', 'agency-main', 'analytics_814142135', '814142135'
WHERE NOT EXISTS (FROM registered)
