-- Every metadata response with its clean account and its body, which is null unless the response is usable.
SELECT response_id, split_part(trim(account_id, :white_space), ':', -1) AS account_id, kind, entity_key,
    CASE WHEN status = 'ok' AND json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS document
FROM linkedin_responses
