-- The videos and images of each Meta account's live ads.
WITH ads AS (
    SELECT DISTINCT row_id, coalesce(id, '') AS ad_id, coalesce(name, '') AS ad_name,
        coalesce(nullif(effective_status, ''), status) AS ad_status, coalesce(campaign.id, '') AS campaign_id,
        coalesce(campaign.name, '') AS campaign_name, coalesce(adset.id, '') AS adset_id,
        coalesce(adset.name, '') AS adset_name
    FROM meta_ads
    WHERE ad_status IN ('ACTIVE', 'PAUSED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED', 'PENDING_REVIEW', 'DISAPPROVED')
)
SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY campaign_name, adset_name, ad_name, row_id, entry_no)
        AS position,
    'meta_ad' AS source, ads.* EXCLUDE (row_id), creative_id,
    coalesce(nullif(creative_name, ''), title, '') AS creative_name,
    media_type, video_id, coalesce(nullif(v.source, ''), permalink_url, '') AS video_url,
    coalesce(nullif(thumbnail_url, ''), picture, '') AS thumbnail_url, image_url
FROM ads JOIN meta_creative_media USING (row_id) LEFT JOIN meta_videos v ON v.id = nullif(video_id, '')
