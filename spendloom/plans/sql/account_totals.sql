-- The first row of each current account pull, or zeros, assuming conversion support.
SELECT p.*, coalesce(spend, 0) AS spend, coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions,
    coalesce(conversions, 0) AS conversions, coalesce(conversion_value, 0) AS conversion_value
FROM current_pulls p LEFT JOIN item_measures m ON m.pull_id = p.pull_id AND row_no = 1
WHERE resource = 'account'
