-- The measures of every report row, assuming conversion support, and whether each field read was a number.
WITH summed(platform, measure, fields) AS (VALUES
    ('google', 'cost_micros', ['metrics.cost_micros']),
    ('google', 'clicks', ['metrics.clicks']),
    ('google', 'impressions', ['metrics.impressions']),
    ('google', 'conversions', ['metrics.conversions']),
    ('google', 'conversion_value', ['metrics.conversions_value']),
    ('meta', 'spend', ['spend']),
    ('meta', 'clicks', ['clicks']),
    ('meta', 'impressions', ['impressions']),
    ('linkedin', 'clicks', ['clicks']),
    ('linkedin', 'impressions', ['impressions']),
    ('linkedin', 'conversions', ['conversions', 'externalWebsiteConversions', 'viralExternalWebsiteConversions',
        'leadGenerationMailContactInfoShares', 'oneClickLeadFormOpens', 'oneClickLeads', 'opens'])
), preferred(platform, measure, fields) AS (VALUES
    ('linkedin', 'spend', ['costInUsd', 'costInLocalCurrency', 'spend', 'totalSpend']),
    ('linkedin', 'conversion_value', ['conversionValueInUsd', 'conversionValue'])
), texts AS (
    SELECT pull_id, row_no, measure, json_extract_string(item, '$.' || unnest(fields)) AS text
    FROM report_items JOIN summed USING (platform)
    UNION ALL
    SELECT pull_id, row_no, measure, arg_min(value ->> '$', preference)
    FROM (
        SELECT *, json_extract(item, unnest(fields)) AS value, generate_subscripts(fields, 1) AS preference
        FROM report_items JOIN preferred USING (platform)
    )
    WHERE (value ->> '$') != '' AND try_cast(value::VARCHAR AS DOUBLE) IS DISTINCT FROM 0
    GROUP BY ALL
    UNION ALL
    SELECT pull_id, row_no, if(list = 'actions', 'conversions', 'conversion_value'), value
    FROM meta_actions
    WHERE treatment = 'counted'
), numbers AS (
    SELECT *, try_cast(coalesce(nullif(text, ''), '0') AS DECIMAL(38, 18)) AS number, round(number, 6) AS amount
    FROM texts
)
SELECT pull_id, row_no, bool_and(number IS NOT NULL) AS readable,
    sum(trunc(number)) FILTER (measure = 'cost_micros')::BIGINT AS cost_micros,
    coalesce(cost_micros * 0.000001, sum(amount) FILTER (measure = 'spend'), 0) AS spend,
    sum(trunc(number)) FILTER (measure = 'clicks')::BIGINT AS clicks,
    sum(trunc(number)) FILTER (measure = 'impressions')::BIGINT AS impressions,
    coalesce(sum(amount) FILTER (measure = 'conversions'), 0) AS conversions,
    coalesce(sum(amount) FILTER (measure = 'conversion_value'), 0) AS conversion_value
FROM numbers
GROUP BY pull_id, row_no
