-- The media entries of each Meta ad creative.
WITH ads AS (
    SELECT DISTINCT * FROM meta_ads
), places AS (
    SELECT row_id, 1 AS tier, 0 AS part, 0 AS place, creative.video_id, NULL AS name, NULL AS thumbnail FROM ads
    UNION ALL
    SELECT row_id, 2, 0, 0, story.video_id, NULL, story.image_url
    FROM (SELECT row_id, creative.object_story_spec.video_data AS story FROM ads)
    UNION ALL
    SELECT row_id, 3, 1, generate_subscripts(cards, 1), unnest(cards).video_id, unnest(cards).name, NULL
    FROM (SELECT row_id, creative.object_story_spec.link_data.child_attachments AS cards FROM ads)
    UNION ALL
    SELECT row_id, 3, 2, generate_subscripts(videos, 1), unnest(videos).video_id, NULL, NULL
    FROM (SELECT row_id, creative.asset_feed_spec.videos FROM ads)
    UNION ALL
    SELECT row_id, 4, 0, 0, '', NULL, NULL FROM ads WHERE creative.image_url != '' OR creative.thumbnail_url != ''
), entries AS (
    SELECT * FROM places WHERE video_id != '' OR tier = 4 QUALIFY tier = min(tier) OVER (PARTITION BY row_id)
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY part, place) AS entry_no,
    split_part(trim(regexp_replace(trim(account_id, :white_space), '(?i)^act_', ''), :white_space), ':', -1)
        AS account_id,
    tier, if(tier = 4, 'image', 'video') AS media_type, video_id, coalesce(creative.id, '') AS creative_id,
    coalesce(nullif(entries.name, ''), creative.name, '') AS creative_name,
    coalesce(nullif(thumbnail, ''), creative.thumbnail_url, '') AS thumbnail_url,
    coalesce(creative.image_url, '') AS image_url
FROM entries JOIN ads USING (row_id)
