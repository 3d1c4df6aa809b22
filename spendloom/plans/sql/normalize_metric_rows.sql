-- Each loose daily row in the warehouse's shape, with its verdict.
WITH chosen AS (
    SELECT DISTINCT row_id, batch_id, lower(trim(source, :white_space)) AS name,
        trim(account_id, :white_space) AS account,
        left(coalesce(nullif(metric_date, ''), nullif(metric_date_alt, '')), 10) AS date_text, clicks, impressions,
        coalesce(spend, 0) AS spend, coalesce(conversions, 0) AS conversions,
        coalesce(nullif(conversion_value, 0), conversion_value_alt, 0) AS conversion_value
    FROM metric_batches
), typed AS (
    SELECT row_id, batch_id, CASE WHEN name IN ('google', 'meta', 'linkedin', 'ga4') THEN name END AS source,
        nullif(CASE
            WHEN name = 'google' THEN replace(account, '-', '')
            WHEN name = 'meta' THEN split_part(trim(regexp_replace(account, '(?i)^act_', ''), :white_space), ':', -1)
            WHEN name IN ('linkedin', 'ga4') THEN split_part(account, ':', -1)
        END, '') AS account_id,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS metric_date,
        date_text, coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions,
        try_cast(COLUMNS('^(spend|conversions|conversion_value)$')::VARCHAR AS DECIMAL(18, 6))::DOUBLE
    FROM chosen
)
SELECT row_id, batch_id, source, account_id, metric_date, spend, clicks, impressions, conversions, conversion_value,
    CASE
        WHEN source IS NULL THEN 'bad_source'
        WHEN account_id IS NULL THEN 'no_account'
        WHEN date_text IS NULL THEN 'undated'
        WHEN metric_date IS NULL THEN 'bad_date'
        WHEN spend + conversions + conversion_value IS NULL THEN 'bad_measure'
        ELSE 'ok'
    END AS verdict
FROM typed
