-- The measures that each current LinkedIn pull credits to each id of its level, assuming conversion support.
WITH pivots AS (
    SELECT *, unnest(json_extract_string(item, '$.pivotValues[*]')) AS urn
    FROM good_rows SEMI JOIN current_pulls USING (pull_id)
    WHERE platform = 'linkedin'
)
SELECT pull_id, account_id, resource, range_start, range_end, conversions_supported,
    split_part(trim(urn, :white_space), ':', -1) AS id, sum(spend) AS spend, sum(clicks)::BIGINT AS clicks,
    sum(impressions)::BIGINT AS impressions, sum(conversions) AS conversions
FROM pivots
WHERE id != '' AND contains(urn, CASE resource
    WHEN 'campaign_group' THEN 'sponsoredCampaignGroup'
    WHEN 'campaign' THEN 'sponsoredCampaign'
    WHEN 'creative' THEN 'sponsoredCreative'
END)
GROUP BY ALL
