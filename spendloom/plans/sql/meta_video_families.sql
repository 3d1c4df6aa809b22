-- Each ad with the family that shared videos tie it to.
WITH RECURSIVE uses AS (
    SELECT DISTINCT m.account_id, id AS ad_id, video_id
    FROM meta_creative_media m JOIN meta_ads USING (row_id)
    WHERE media_type = 'video' AND id != ''
), reached AS (
    SELECT * FROM uses
    UNION
    SELECT r.account_id, r.ad_id, onward.video_id
    FROM reached r
        JOIN uses via ON (via.account_id, via.video_id) = (r.account_id, r.video_id)
        JOIN uses onward ON (onward.account_id, onward.ad_id) = (via.account_id, via.ad_id)
)
SELECT account_id, reached.ad_id, min(uses.ad_id) AS family_id, count(DISTINCT uses.ad_id) AS ads,
    count(DISTINCT video_id) AS videos
FROM reached JOIN uses USING (account_id, video_id)
GROUP BY ALL
