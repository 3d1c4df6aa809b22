-- Whether a snapshot could still answer each logged request.
SELECT f.request_id, route, request_key,
    CASE WHEN expires_at > '2024-03-15 20:00:00' THEN 'fresh' WHEN expires_at IS NULL THEN 'missing' ELSE 'stale' END
        AS state,
    expires_at, if(state = 'fresh', response_json, NULL) AS response_json,
    if(state = 'fresh', row_count, NULL) AS row_count
FROM request_fingerprints f LEFT JOIN upsert_snapshots USING (route, request_key)
WHERE request_key IS NOT NULL
