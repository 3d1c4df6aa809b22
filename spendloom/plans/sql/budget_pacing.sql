-- Each client platform's spend in March 2024 against its budget.
WITH entries AS (
    SELECT lower(trim(client_key, :white_space)) AS client_key, lower(trim(platform, :white_space)) AS platform,
        entry_no, CASE WHEN amount >= 0 THEN amount::DECIMAL(28, 6) END AS budget
    FROM client_budgets
    WHERE month BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
), latest AS (
    SELECT * FROM entries QUALIFY entry_no = max(entry_no) OVER (PARTITION BY client_key, platform)
), spent AS (
    SELECT source AS platform, account_id, count(*) AS stored, sum(spend) AS total
    FROM metrics_daily
    WHERE metric_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
    GROUP BY ALL
)
SELECT client_key, platform, account_id, budget::DOUBLE AS budget, coalesce(stored, 0) AS days_stored,
    coalesce(total, 0)::DOUBLE AS spend, 31 * total::DOUBLE / stored AS projected_spend,
    (budget - coalesce(total, 0))::DOUBLE AS remaining,
    CASE
        WHEN budget IS NULL THEN 'no_budget'
        WHEN stored IS NULL THEN 'no_data'
        WHEN total > budget THEN 'exceeded'
        WHEN 310 * total > 11 * budget * stored THEN 'over'
        WHEN 310 * total < 9 * budget * stored THEN 'under'
        ELSE 'on_track'
    END AS status
FROM sync_client_targets LEFT JOIN latest USING (client_key, platform) LEFT JOIN spent USING (platform, account_id)
WHERE account_id IS NOT NULL OR budget IS NOT NULL
