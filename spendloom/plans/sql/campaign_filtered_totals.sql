-- The totals that each logged ad set or creative request gets.
WITH texts AS (
    SELECT request_id, route = 'meta.adsets.performance' AS is_meta,
        trim(coalesce(arguments ->> 'account_id', ''), :white_space) AS account,
        trim(coalesce(arguments ->> 'campaign_id', ''), :white_space) AS campaign,
        coalesce(preset, 'LAST_30_DAYS') AS preset, coalesce(known, true) AS known
    FROM readable_requests LEFT JOIN resolve_date_presets USING (request_id)
    WHERE route IN ('meta.adsets.performance', 'linkedin.creatives.performance')
), asked AS (
    SELECT *, if(is_meta, 'meta', 'linkedin') AS platform, if(is_meta, 'adset', 'creative') AS resource,
        split_part(if(is_meta, trim(regexp_replace(account, '(?i)^act_', ''), :white_space), account), ':', -1)
            AS account_id,
        if(is_meta, campaign, split_part(campaign, ':', -1)) AS wanted
    FROM texts JOIN preset_ranges USING (preset)
), judged AS (
    SELECT request_id, pull_id, wanted,
        CASE WHEN NOT known OR account_id = '' THEN 'invalid' WHEN pull_id IS NULL THEN 'no_data' ELSE 'ok' END
            AS outcome
    FROM asked LEFT JOIN current_pulls USING (platform, resource, account_id, range_start, range_end)
), children AS (
    SELECT pull_id, campaign_id, spend, clicks, impressions, conversions FROM linkedin_reported_creatives
    UNION ALL
    SELECT pull_id, coalesce(item ->> 'campaign_id', ''), spend, clicks, impressions, conversions
    FROM good_rows
    WHERE platform = 'meta'
)
SELECT request_id, outcome, if(outcome = 'ok', count(campaign_id), NULL) AS child_count,
    sum(coalesce(spend, 0)) FILTER (outcome = 'ok')::DOUBLE AS spend,
    sum(coalesce(clicks, 0)) FILTER (outcome = 'ok')::BIGINT AS clicks,
    sum(coalesce(impressions, 0)) FILTER (outcome = 'ok')::BIGINT AS impressions,
    sum(coalesce(conversions, 0)) FILTER (outcome = 'ok')::DOUBLE AS conversions
FROM judged LEFT JOIN children ON children.pull_id = judged.pull_id AND wanted IN ('', campaign_id)
GROUP BY request_id, outcome
