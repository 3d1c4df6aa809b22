-- The logged requests whose JSON is an object, with the last value of each of its keys.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(request_json) THEN request_json::JSON END AS document FROM service_requests
), members AS (
    SELECT request_id, member.key, arg_max_null(member.value, member.id) AS value
    FROM documents, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    GROUP BY ALL
), rebuilt AS (
    SELECT request_id,
        string_agg(to_json(key) || ':' || coalesce(json(value)::VARCHAR, 'null'), ',' ORDER BY key) AS members
    FROM members
    GROUP BY ALL
)
SELECT documents.* EXCLUDE (document), '{' || coalesce(members, '') || '}' AS arguments
FROM documents LEFT JOIN rebuilt USING (request_id)
WHERE json_type(document) = 'OBJECT'
