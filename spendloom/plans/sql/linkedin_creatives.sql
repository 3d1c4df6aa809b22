-- Every creative in a single lookup (place 0) or on a page of a listing.
SELECT response_id, 0 AS place, account_id, kind, document AS creative
FROM linkedin_answers
WHERE kind = 'creative'
UNION ALL
SELECT response_id, generate_subscripts(json_extract(document, '$.elements[*]'), 1), account_id, kind,
    unnest(json_extract(document, '$.elements[*]'))
FROM linkedin_answers
WHERE kind = 'creative_list'
