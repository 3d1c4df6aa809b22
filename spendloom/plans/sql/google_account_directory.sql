-- The accessible Google accounts with their details.
WITH accessible AS (
    SELECT DISTINCT trim(split_part(id, '/', -1), :white_space) AS id
    FROM ad_accounts
    WHERE platform = 'google' AND listing = 'accessible'
), details AS (
    SELECT *
    FROM ad_accounts
    WHERE platform = 'google' AND listing = 'customer'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1
)
SELECT id AS account_id, row_number() OVER (ORDER BY id) AS position, 'customers/' || id AS resource_name,
    if(error IS NULL, name, NULL) AS descriptive_name, if(error IS NULL, currency, NULL) AS currency_code,
    if(error IS NULL, time_zone, NULL) AS time_zone, if(error IS NULL, 'ok', 'error') AS status, error
FROM accessible LEFT JOIN details USING (id)
WHERE id != ''
