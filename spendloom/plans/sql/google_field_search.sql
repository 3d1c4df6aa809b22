-- The usual fields of the campaign and customer reports, for every accessible account.
WITH searches(search, resource, range_start, fields) AS (
    VALUES
        ('campaign', 'daily', DATE '2024-03-09', ['campaign.id', 'campaign.status', 'segments.date', 'metrics.clicks']),
        ('customer', 'account', DATE '2024-02-15',
            ['customer.descriptive_name', 'customer.currency_code', 'customer.time_zone', 'metrics.cost_micros'])
), deciding AS (
    SELECT * FROM latest_pulls WHERE platform = 'google' AND range_end = DATE '2024-03-15'
), asked AS (
    SELECT account_id, currency_code, time_zone, searches.* FROM google_account_directory, searches
), answers AS (
    SELECT search, account_id, currency_code, time_zone, verdict, message, row_count, row_no, item,
        unnest(CASE WHEN row_no IS NULL THEN [''] ELSE fields END) AS field
    FROM asked
    LEFT JOIN deciding USING (account_id, resource, range_start)
    LEFT JOIN (SELECT pull_id, row_no, item FROM good_rows) USING (pull_id)
)
SELECT search AS resource, account_id, coalesce(row_no, 0) AS row_no, field,
    coalesce(
        item ->> ('$.' || nullif(field, '')),
        CASE field WHEN 'customer.currency_code' THEN currency_code WHEN 'customer.time_zone' THEN time_zone END
    ) AS value,
    CASE verdict WHEN 'good' THEN 'ok' ELSE 'error' END AS status, coalesce(row_count, 0) AS row_count,
    CASE WHEN verdict IS NULL THEN 'No pull has landed for this date range' WHEN verdict != 'good' THEN message END
        AS error
FROM answers
