-- Each client's daily paid spend beside its site's outcomes.
WITH delivery AS (
    SELECT client_key, metric_date, sum(spend)::DOUBLE AS spend, sum(clicks)::BIGINT AS ad_clicks
    FROM sync_client_targets t JOIN metrics_daily m ON (m.source, m.account_id) = (t.platform, t.account_id)
    GROUP BY ALL
), traffic AS (
    SELECT project, dataset, metric_date, count(*) FILTER (event_name = 'session_start') AS sessions,
        count(*) FILTER (is_conversion) AS conversions
    FROM dated_events
    WHERE shard_date IS NOT NULL
    GROUP BY ALL
)
SELECT client_key, metric_date, coalesce(spend, 0) AS spend, coalesce(ad_clicks, 0) AS ad_clicks,
    coalesce(sessions, 0) AS sessions, coalesce(conversions, 0) AS site_conversions,
    coalesce(spend, 0) / nullif(conversions, 0) AS cost_per_conversion
FROM event_property_targets CROSS JOIN last_30_days
    LEFT JOIN delivery USING (client_key, metric_date)
    LEFT JOIN traffic USING (project, dataset, metric_date)
WHERE client_key IN (SELECT client_key FROM sync_client_targets)
