-- The current record of each group, campaign and creative.
SELECT account_id, kind, key AS id, response_id, name, status,
    coalesce(entity ->> 'intendedStatus', '') AS intended_status,
    coalesce(list_filter(list_transform(
        CASE kind
            WHEN 'campaign' THEN
                json_extract_string(entity, ['campaignGroup', 'associatedCampaignGroup', 'campaignGroupUrn'])
            WHEN 'creative' THEN json_extract_string(entity, ['campaign'])
        END, lambda urn: split_part(trim(urn, :white_space), ':', -1)), lambda tail: tail != '')[1], '') AS parent_id,
    run_schedule_start, run_schedule_end
FROM linkedin_entities
WHERE kind != 'group_search'
QUALIFY response_id = max(response_id) OVER (PARTITION BY account_id, kind, key) AND usable
