-- The owned and client Meta accounts by name.
WITH listed AS (
    SELECT *, split_part(trim(regexp_replace(trim(coalesce(nullif(account_id, ''), id), :white_space), '(?i)^act_', ''),
            :white_space), ':', -1) AS account,
        row_number() OVER (ORDER BY listing = 'client', row_id) AS arrival,
        coalesce(nullif(name, ''), business_name, '') AS shown_name
    FROM ad_accounts
    WHERE platform = 'meta' AND listing IN ('owned', 'client')
), winners AS (
    SELECT *, min(arrival) OVER (PARTITION BY account) AS first_seen
    FROM listed
    WHERE account != ''
    QUALIFY arrival = max(arrival) OVER (PARTITION BY account)
)
SELECT account AS account_id,
    row_number() OVER (ORDER BY lower(coalesce(nullif(shown_name, ''), account)), first_seen) AS position,
    shown_name AS name,
    CASE coalesce(account_status, 0)
        WHEN 0 THEN '' WHEN 1 THEN 'ACTIVE' WHEN 2 THEN 'DISABLED' WHEN 3 THEN 'UNSETTLED'
        WHEN 7 THEN 'PENDING_RISK_REVIEW' WHEN 8 THEN 'PENDING_SETTLEMENT' WHEN 9 THEN 'IN_GRACE_PERIOD'
        WHEN 100 THEN 'PENDING_CLOSURE' WHEN 101 THEN 'CLOSED' ELSE account_status::VARCHAR
    END AS status,
    coalesce(currency, '') AS currency, listing AS ownership
FROM winners
