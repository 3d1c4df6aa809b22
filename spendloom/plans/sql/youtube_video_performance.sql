-- The summed results of each YouTube video's links to ads.
SELECT account_id, youtube_video_id, count(DISTINCT nullif(ad_id, '')) AS ads,
    coalesce(sum(cost_micros), 0) / 1e6 AS spend, coalesce(sum(links.clicks), 0)::BIGINT AS clicks,
    coalesce(sum(links.impressions), 0)::BIGINT AS impressions,
    coalesce(sum(try_cast(conversions AS DECIMAL(28, 6))), 0)::DOUBLE AS conversions,
    coalesce(sum(links.clicks) / nullif(sum(links.impressions), 0), 0) AS ctr
FROM youtube_inventory AS links
WHERE source = 'ad_group_ad_asset_view'
GROUP BY ALL
