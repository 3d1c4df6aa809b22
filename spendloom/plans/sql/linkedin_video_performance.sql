-- The results of the creatives that use each video.
WITH uses AS (
    SELECT DISTINCT account_id, video_urn, creative_id AS id FROM linkedin_media_inventory WHERE media_type = 'video'
)
SELECT account_id, video_urn, count(*) AS creatives, count(position) AS reported_creatives,
    coalesce(sum(spend::DECIMAL(28, 6)), 0)::DOUBLE AS spend, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(conversions::DECIMAL(28, 6)), 0)::DOUBLE AS conversions,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr
FROM uses LEFT JOIN (FROM linkedin_creative_report WHERE entity_level = 'creative') USING (account_id, id)
GROUP BY ALL
