-- The last 30 days of every accessible Google account, and their total.
WITH attempts AS (
    SELECT *
    FROM latest_pulls
    WHERE platform = 'google' AND resource = 'account' AND range_start = '2024-02-15' AND range_end = '2024-03-15'
), accounts AS (
    SELECT account_id, pull_id, verdict IS NOT DISTINCT FROM 'good' AS ok
    FROM google_account_directory LEFT JOIN attempts USING (account_id)
), summaries AS (
    SELECT 'account' AS entity_level, accounts.account_id, if(ok, 'ok', 'error') AS status,
        arg_max(descriptive_name, row_no) FILTER (descriptive_name != '') AS descriptive_name,
        sum(coalesce(impressions, 0)) FILTER (ok) AS impressions, sum(coalesce(clicks, 0)) FILTER (ok) AS clicks,
        sum(coalesce(conversions, 0)::DECIMAL(28, 6)) FILTER (ok) AS conversions,
        sum(coalesce(cost_micros, 0)) FILTER (ok) AS cost_micros, ok::INT AS successes, (NOT ok)::INT AS failures
    FROM accounts LEFT JOIN google_report_rows USING (pull_id)
    GROUP BY accounts.account_id, ok
), with_total AS (
    SELECT * FROM summaries
    UNION ALL
    SELECT 'total', '', NULL, NULL,
        coalesce(sum(COLUMNS('impressions|clicks|conversions|cost_micros|successes|failures')), 0)
    FROM summaries
)
SELECT entity_level, account_id, status, descriptive_name, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
    conversions::DOUBLE AS conversions, cost_micros::BIGINT AS cost_micros, cost_micros / 1e6 AS spend,
    if(impressions = 0, 0, clicks / impressions) AS ctr, successes::BIGINT AS success_count,
    failures::BIGINT AS failure_count
FROM with_total
