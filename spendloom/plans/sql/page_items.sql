-- Each distinct page with the JSON rows of its body, which are null if the body is not in its platform's shape.
WITH documents AS (
    SELECT DISTINCT pull_id, page_no, r.platform, status, error,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM report_pages JOIN pull_requests r USING (pull_id)
), lists AS (
    SELECT *, CASE
        WHEN platform = 'google' THEN document
        WHEN json_type(document) = 'OBJECT' AND platform IN ('meta', 'linkedin') THEN
            coalesce(nullif(json_extract(document, if(platform = 'meta', 'data', 'elements')), 'null'), '[]')
    END AS list
    FROM documents
)
SELECT pull_id, page_no, platform, status, error, CASE
    WHEN json_type(list) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(list, '$[*]')) THEN json_extract(list, '$[*]')
END AS items
FROM lists
