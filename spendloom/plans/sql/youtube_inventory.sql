-- Each Google account's merged videos.
WITH merged AS (
    SELECT account_id, source, youtube_video_id, min(row_id) AS first_row,
        coalesce(
            arg_min(nullif(COLUMNS('^(campaign_|ad_|asset_)|_title$'), ''), row_id),
            min(COLUMNS('^(campaign_|ad_|asset_)|_title$'))),
        arg_min({impressions: impressions, clicks: clicks, cost_micros: cost_micros, conversions: conversions}, row_id)
            FILTER (coalesce(impressions, clicks, cost_micros, conversions) IS NOT NULL) AS metrics
    FROM youtube_source_rows
    GROUP BY account_id, source, youtube_video_id, coalesce(ad_id, ''), coalesce(asset_id, '')
)
SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY coalesce(campaign_name, ''), coalesce(ad_group_name, ''),
        coalesce(ad_name, ''), youtube_video_id, list_position(['ad_group_ad_asset_view', 'video_ad', 'asset'], source),
        first_row) AS position,
    source, campaign_id, campaign_name, ad_group_id, ad_group_name, ad_id, ad_name, ad_status, asset_id, asset_name,
    asset_field_type, youtube_video_id, youtube_video_title, youtube_watch_url, youtube_embed_url,
    youtube_thumbnail_url,
    unnest(metrics)
FROM merged JOIN (SELECT DISTINCT * EXCLUDE (raw_text) FROM youtube_video_links) USING (youtube_video_id)
