-- Daily traffic per property, from the events that came in time.
SELECT project, dataset, metric_date, count(*) FILTER (event_name = 'session_start') AS clicks,
    count(*) FILTER (event_name = 'page_view') AS impressions, count(*) FILTER (is_conversion) AS conversions
FROM dated_events
WHERE shard_date - metric_date <= 6
GROUP BY ALL
