-- The distinct events of daily shards that name a browser.
SELECT DISTINCT * FROM dated_events WHERE shard_date IS NOT NULL AND user_pseudo_id != ''
