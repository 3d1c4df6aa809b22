-- Each client's five costliest campaigns.
SELECT client_key, row_number() OVER (PARTITION BY client_key ORDER BY spend DESC, platform, campaign_id) AS position,
    * EXCLUDE (client_key)
FROM client_campaigns
QUALIFY position <= 5
