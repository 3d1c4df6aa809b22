-- Every known ad account with what is amiss about it.
WITH directories AS (
    SELECT 'google' AS platform, account_id, true AS in_directory FROM google_account_directory
    UNION SELECT 'meta', account_id, true FROM meta_account_directory
    UNION SELECT 'linkedin', account_id, true FROM linkedin_account_directory
), registered AS (
    SELECT platform, account_id, list(client_key ORDER BY client_key) AS clients FROM sync_client_targets GROUP BY ALL
), spent AS (
    SELECT source AS platform, account_id,
        sum(spend) FILTER (metric_date BETWEEN '2024-02-15' AND '2024-03-15') AS spend
    FROM paid_days
    GROUP BY ALL
)
SELECT platform, account_id, coalesce(clients, []) AS client_keys, in_directory IS NOT NULL AS listed,
    coalesce(spend, 0)::DOUBLE AS spend,
    CASE WHEN clients IS NULL THEN 'unassigned' WHEN NOT listed THEN 'not_listed' WHEN len(clients) > 1 THEN 'shared'
        ELSE 'ok' END AS finding
FROM directories FULL JOIN registered USING (platform, account_id) FULL JOIN spent USING (platform, account_id)
WHERE account_id != ''
