-- The videos, or failing those the images, of each listed creative.
WITH located AS (
    SELECT c.*, CASE
        WHEN (c.response_id, place) IN (SELECT (response_id, place) FROM linkedin_media) THEN (c.response_id, place)
        ELSE (coalesce(p.response_id, u.response_id), 0)
    END AS media_at
    FROM linkedin_listed_creatives c
        LEFT JOIN linkedin_lookups p ON p.account_id = c.account_id AND p.kind = 'post' AND p.entity_key = post
        LEFT JOIN linkedin_lookups u ON u.account_id = c.account_id AND u.kind = 'ugc_post'
            AND u.entity_key = if(contains(post, 'ugcPost'), split_part(post, ':', -1), NULL)
), shown AS (
    SELECT located.*, urn, media_type, media_type = 'video' AS is_video
    FROM located JOIN linkedin_media m ON (m.response_id, m.place) = media_at
    QUALIFY is_video = max(is_video) OVER (PARTITION BY located.account_id, position)
)
SELECT s.account_id,
    row_number() OVER (
        PARTITION BY s.account_id ORDER BY coalesce(r.name, ''), creative_name, creative_id, s.position,
        urn) AS position,
    'linkedin_creative' AS source, creative_id, creative_name, creative_status, campaign_id,
    coalesce(r.name, '') AS campaign_name, media_type, if(is_video, urn, '') AS video_urn,
    if(is_video, coalesce(document ->> 'downloadUrl', ''), '') AS video_url,
    coalesce(json_extract_string(document, if(is_video, 'thumbnail', 'downloadUrl')), '') AS thumbnail_url,
    if(is_video, '', coalesce(document ->> 'downloadUrl', '')) AS image_url
FROM shown s
    LEFT JOIN linkedin_lookups l ON (l.account_id, l.kind, entity_key) = (s.account_id, media_type, urn)
    LEFT JOIN linkedin_entity_records r ON (r.account_id, r.kind, r.id) = (s.account_id, 'campaign', campaign_id)
