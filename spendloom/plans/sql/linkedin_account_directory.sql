-- Every listed LinkedIn account.
SELECT row_id, split_part(trim(coalesce(id, ''), :white_space), ':', -1) AS account_id,
    coalesce(nullif(name, ''), reference, '') AS name, coalesce(status, '') AS status,
    coalesce(currency, '') AS currency,
    coalesce(account_type, '') AS account_type
FROM ad_accounts
WHERE platform = 'linkedin'
