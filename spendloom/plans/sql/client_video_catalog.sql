-- Each client's distinct videos on the three platforms.
WITH uses AS (
    SELECT 'meta' AS platform, account_id, video_id AS video_key, ad_id, campaign_id, video_url, thumbnail_url
    FROM meta_video_inventory
    UNION ALL
    SELECT 'linkedin', account_id, video_urn, creative_id, campaign_id, video_url, thumbnail_url
    FROM linkedin_video_inventory
    UNION ALL
    SELECT 'google', account_id, youtube_video_id, ad_id, campaign_id, youtube_watch_url, youtube_thumbnail_url
    FROM youtube_inventory
)
SELECT client_key, platform, video_key, count(DISTINCT nullif(ad_id, '')) AS ads,
    count(DISTINCT nullif(campaign_id, '')) AS campaigns, coalesce(min(nullif(video_url, '')), '') AS video_url,
    coalesce(min(nullif(thumbnail_url, '')), '') AS thumbnail_url
FROM sync_client_targets JOIN uses USING (platform, account_id)
GROUP BY ALL
