-- Every landed spelling of an account with its clean id.
SELECT DISTINCT platform, account_id AS raw_id,
    CASE platform
        WHEN 'google' THEN replace(trim(account_id, :white_space), '-', '')
        WHEN 'meta' THEN
            split_part(trim(regexp_replace(trim(account_id, :white_space), '(?i)^act_', ''), :white_space), ':', -1)
        ELSE split_part(trim(account_id, :white_space), ':', -1)
    END AS account_id
FROM report_pages
