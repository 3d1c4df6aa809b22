-- Google's rows of the unified table after its sync.
SELECT * EXCLUDE (source) FROM synced_ad_days WHERE source = 'google'
