-- Every spelling of an ad account with its clean id and API form.
SELECT *,
    CASE platform WHEN 'meta' THEN 'act_' WHEN 'linkedin' THEN 'urn:li:sponsoredAccount:' ELSE '' END || account_id
        AS api_id,
    count(*) OVER (PARTITION BY platform, account_id) AS spellings
FROM account_spellings
WHERE platform IN ('google', 'meta', 'linkedin')
