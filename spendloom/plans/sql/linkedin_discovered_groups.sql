-- The groups that recent analytics mention, themselves or through a campaign.
WITH seen AS (
    SELECT c.account_id, if(resource = 'campaign', r.parent_id, c.id) AS id,
        bool_or(resource = 'campaign_group') AS seen_directly, bool_or(resource = 'campaign') AS seen_via_campaign
    FROM linkedin_credits c
        LEFT JOIN linkedin_entity_records r ON (r.account_id, r.kind, r.id) = (c.account_id, 'campaign', c.id)
    WHERE resource != 'creative' AND range_end = '2024-03-15' AND range_end - range_start + 1 IN (180, 90, 30)
    GROUP BY ALL
)
SELECT s.*, coalesce(name, '') AS name, coalesce(status, '') AS status,
    coalesce(run_schedule_start, '') AS run_schedule_start, coalesce(run_schedule_end, '') AS run_schedule_end
FROM seen s LEFT JOIN linkedin_entity_records g ON (g.account_id, g.kind, g.id) = (s.account_id, 'campaign_group', s.id)
WHERE s.id != ''
