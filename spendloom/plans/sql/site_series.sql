-- The last 30 days of each registered web property.
WITH targets AS (
    SELECT * FROM event_property_targets QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY entry_no DESC) = 1
), in_range AS (
    SELECT * FROM dated_events WHERE table_suffix BETWEEN '20240215' AND '20240315'
)
SELECT 'ga4' AS source, account_id, metric_date, 0::DOUBLE AS spend,
    count(*) FILTER (event_name = 'session_start') AS clicks, count(*) FILTER (event_name = 'page_view') AS impressions,
    count(*) FILTER (is_conversion)::DOUBLE AS conversions, 0::DOUBLE AS conversion_value
FROM targets CROSS JOIN last_30_days LEFT JOIN in_range USING (project, dataset, metric_date)
GROUP BY ALL
