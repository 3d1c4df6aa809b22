-- The asking account's groups in each search.
SELECT e.account_id, entity_key AS scope, key::BIGINT + 1 AS element_no,
    split_part(trim(entity ->> 'id', :white_space), ':', -1) AS id, name, status, run_schedule_start, run_schedule_end
FROM linkedin_entities e JOIN linkedin_lookups USING (response_id)
WHERE e.kind = 'group_search' AND id != '' AND (
    scope IN ('account', 'global_account')
    OR scope IN ('global_all', 'global_active')
        AND nullif(split_part(trim(entity ->> 'account', :white_space), ':', -1), '') = e.account_id)
