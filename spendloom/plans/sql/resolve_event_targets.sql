-- The event target that each logged site sync request meant.
WITH asked AS (
    SELECT request_id, nullif(lower(trim(arguments ->> 'client_key', :white_space)), '') AS client_key,
        arguments ->> 'bq_project_id' AS project, arguments ->> 'bq_dataset_id' AS dataset,
        arguments ->> 'account_id' AS account_id
    FROM readable_requests
    WHERE route = 'ga4.sync'
), tidied AS (
    SELECT request_id, client_key,
        nullif(trim(regexp_replace(trim(COLUMNS('^(project|dataset|account_id)$'), :white_space),
            '(?s)^(?:"(.*)"|''(.*)'')$', '\1\2'), :white_space), '')
    FROM asked
)
SELECT request_id, if(t.client_key IS NULL, 'unknown_client', 'registry') AS resolved_by, t.label, t.project,
    t.dataset, t.account_id
FROM tidied LEFT JOIN event_property_targets t ON t.client_key = tidied.client_key AND t.entry_no IS NOT NULL
WHERE tidied.client_key IS NOT NULL
UNION ALL
SELECT request_id, 'explicit', project, project, dataset,
    coalesce(account_id, regexp_replace(dataset, '^analytics_', ''))
FROM tidied
WHERE client_key IS NULL AND project IS NOT NULL AND dataset IS NOT NULL
UNION ALL
SELECT request_id, 'default', 'default', 'agency-main', 'analytics_814142135', '814142135'
FROM tidied
WHERE client_key IS NULL AND (project IS NULL OR dataset IS NULL)
