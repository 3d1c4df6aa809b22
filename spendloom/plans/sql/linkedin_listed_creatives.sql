-- Each account's creatives, from its listing or else from recent analytics, with where each was read.
WITH listed AS (
    SELECT *
    FROM linkedin_creatives
    WHERE kind = 'creative_list' AND account_id NOT IN (
        SELECT account_id FROM linkedin_answers WHERE kind = 'creative_list' AND document IS NULL)
), found AS (
    SELECT account_id, 'listing' AS origin, '' AS seen_as, response_id, place, creative FROM listed
    UNION ALL
    SELECT c.account_id, 'analytics', id, response_id, 0, document
    FROM linkedin_credits c JOIN linkedin_lookups l ON (l.account_id, kind, entity_key) = (c.account_id, resource, id)
    WHERE resource = 'creative' AND range_start = '2023-09-18' AND range_end = '2024-03-15'
        AND c.account_id NOT IN (SELECT account_id FROM listed)
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY seen_as, response_id, place) AS position, origin,
    split_part(trim(creative ->> 'id', :white_space), ':', -1) AS creative_id,
    coalesce(creative ->> 'name', '') AS creative_name, coalesce(creative ->> 'intendedStatus', '') AS creative_status,
    split_part(trim(coalesce(creative ->> 'campaign', ''), :white_space), ':', -1) AS campaign_id,
    response_id, place, nullif(trim(creative ->> '$.content.reference', :white_space), '') AS post
FROM found
WHERE creative_id != ''
