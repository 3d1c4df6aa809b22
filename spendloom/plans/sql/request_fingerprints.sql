-- Each logged request's canonical JSON and key.
SELECT request_id, s.route,
    array_to_string(list_transform(regexp_extract_all(arguments, '(?s)\\u00..|\\.|[^\\]+'),
        lambda piece: if(starts_with(piece, '\u'), lower(piece), piece)), '') AS canonical_json,
    sha256(s.route || ':' || canonical_json) AS request_key
FROM service_requests s LEFT JOIN readable_requests USING (request_id)
