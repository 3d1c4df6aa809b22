-- The unified table after the accepted batches have been upserted.
WITH winners AS (
    SELECT source, account_id, metric_date, spend, clicks, impressions, conversions, conversion_value, synced_at
    FROM judged_batch_rows
    WHERE accepted AND verdict = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY source, account_id, metric_date ORDER BY synced_at DESC, batch_id DESC, row_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM stored_days ANTI JOIN winners USING (source, account_id, metric_date)
