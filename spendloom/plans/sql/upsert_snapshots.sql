-- The last successful response to each distinct request.
SELECT route, request_key, request_id, canonical_json, response_json, coalesce(row_count, 0) AS row_count,
    requested_at::TIMESTAMP AS created_at,
    created_at + to_seconds(greatest(coalesce(ttl_seconds, 3600), 0)) AS expires_at
FROM service_requests JOIN request_fingerprints USING (request_id, route)
WHERE status = 'ok' AND request_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route, request_key ORDER BY requested_at DESC, request_id DESC) = 1
