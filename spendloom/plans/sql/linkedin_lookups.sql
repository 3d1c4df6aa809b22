-- What each lookup finds.
SELECT *
FROM linkedin_answers
QUALIFY response_id = max(response_id) OVER (PARTITION BY account_id, kind, entity_key) AND document IS NOT NULL
