-- The video id and links in each distinct text given as a video id.
WITH texts AS (
    SELECT DISTINCT asset.youtube_video_asset.youtube_video_id AS raw_text, trim(raw_text, :white_space) AS text
    FROM google_media
    WHERE raw_text IS NOT NULL
)
SELECT raw_text,
    if(regexp_full_match(text, '[\w-]{11}'), text, nullif(regexp_extract(text,
        '(?:(?:youtube\.com|tube\.example)/(?:embed/|shorts/|watch\?.*v=)|(?:youtu\.be|tu\.example)/)([\w-]{11})',
        1), ''))
        AS youtube_video_id,
    'https://www.youtube.com/watch?v=' || youtube_video_id AS youtube_watch_url,
    'https://www.youtube.com/embed/' || youtube_video_id AS youtube_embed_url,
    'https://img.youtube.com/vi/' || youtube_video_id || '/hqdefault.jpg' AS youtube_thumbnail_url
FROM texts
