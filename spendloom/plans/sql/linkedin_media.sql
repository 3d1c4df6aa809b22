-- The distinct media URNs of every creative and post.
WITH searched AS (
    SELECT response_id, place, account_id, kind, unnest(json_extract(creative, ['content', 'inlineContent'])) AS part
    FROM linkedin_creatives
    UNION ALL
    SELECT response_id, 0, account_id, kind, document FROM linkedin_answers WHERE kind IN ('post', 'ugc_post')
)
SELECT DISTINCT response_id, place, trim(node.value ->> '$', :white_space) AS urn, account_id, kind, CASE
    WHEN urn ILIKE '%:video:%' THEN 'video'
    WHEN urn ILIKE '%:image:%' OR urn ILIKE '%:digitalmediaasset:%' THEN 'image'
END AS media_type
FROM searched, json_tree(part) AS node
WHERE json_type(part) = 'OBJECT' AND node.type = 'VARCHAR' AND starts_with(urn, 'urn:li:') AND media_type IS NOT NULL
