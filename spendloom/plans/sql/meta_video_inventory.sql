-- The videos of each Meta account's live ads.
SELECT * REPLACE (row_number() OVER (PARTITION BY account_id ORDER BY position) AS position)
FROM meta_media_inventory
WHERE media_type = 'video'
