-- The videos of each LinkedIn account's creatives.
SELECT * REPLACE (row_number() OVER (PARTITION BY account_id ORDER BY position) AS position)
FROM linkedin_media_inventory
WHERE media_type = 'video'
