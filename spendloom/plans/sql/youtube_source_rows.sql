-- The video rows of Google's three sources.
WITH flat AS (
    SELECT DISTINCT row_id, replace(trim(account_id, :white_space), '-', '') AS account_id, resource,
        {campaign_id: campaign.id, campaign_name: campaign.name, ad_group_id: ad_group.id, ad_group_name: ad_group.name,
            ad_id: ad_group_ad.ad.id, ad_name: ad_group_ad.ad.name, ad_status: ad_group_ad.status} AS context,
        ad_group_ad.status IS DISTINCT FROM 'REMOVED' AS live, ad_group_ad.ad, ad_group_ad_asset_view.field_type, asset,
        metrics, youtube_video_id
    FROM google_media LEFT JOIN youtube_video_links ON raw_text = asset.youtube_video_asset.youtube_video_id
), sources AS (
    SELECT resource AS source, row_id, context, field_type, metrics
    FROM flat
    WHERE resource = 'ad_group_ad_asset_view' AND live AND field_type IN ('YOUTUBE_VIDEO', 'VIDEO')
    UNION ALL
    SELECT resource, row_id, NULL, NULL, NULL FROM flat WHERE resource = 'asset' AND asset.type = 'YOUTUBE_VIDEO'
    UNION ALL
    SELECT 'video_ad', assets.row_id, arg_max(ads.context, ads.row_id), 'VIDEO', NULL
    FROM flat assets JOIN flat ads ON ads.account_id = assets.account_id
        AND trim(split_part(ads.ad.video_ad.video.asset, '/', -1), :white_space) = nullif(assets.asset.id, '')
    WHERE assets.resource = 'asset' AND ads.resource = 'ad_group_ad' AND ads.live AND ads.ad.type = 'VIDEO_AD'
    GROUP BY assets.row_id
)
SELECT source, row_id, account_id, unnest(s.context), asset.id AS asset_id, asset.name AS asset_name,
    s.field_type AS asset_field_type, youtube_video_id, asset.youtube_video_asset.youtube_video_title, unnest(s.metrics)
FROM sources s JOIN flat USING (row_id)
WHERE youtube_video_id IS NOT NULL
