-- The account and date range of every group report that can be made, with the pull that gives its children.
SELECT t.*, t.conversions_supported OR g.conversions_supported AS converts,
    if(g.pull_id IN (SELECT pull_id FROM linkedin_credits), g.pull_id, c.pull_id) AS child_pull
FROM account_totals t
    JOIN (FROM current_pulls WHERE resource = 'campaign_group') g USING (platform, account_id, range_start, range_end)
    LEFT JOIN (FROM current_pulls WHERE resource = 'campaign') c USING (platform, account_id, range_start, range_end)
WHERE platform = 'linkedin' AND (c.pull_id IS NOT NULL OR g.pull_id IN (SELECT pull_id FROM linkedin_credits))
