-- Each loose daily row with its batch's acceptance and arrival.
SELECT *, bool_and(verdict IN ('ok', 'undated')) OVER batch AS accepted, min(synced_at) OVER batch AS batch_received_at
FROM normalize_metric_rows
    JOIN (SELECT DISTINCT row_id, received_at::TIMESTAMP AS synced_at FROM metric_batches) USING (row_id)
WINDOW batch AS (PARTITION BY batch_id)
