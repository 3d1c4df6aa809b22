-- Each client's reported campaigns beside the paid visits that name them.
WITH visited AS (
    SELECT client_key, lower(trim(traffic_source.source, :white_space)) AS platform,
        coalesce(trim(traffic_source.campaign_id, :white_space), '') AS campaign_id, count(*) AS starts
    FROM visitor_events JOIN event_property_targets USING (project, dataset)
    WHERE event_name = 'session_start' AND event_timestamp::DATE BETWEEN DATE '2024-02-15' AND DATE '2024-03-15'
        AND platform IN ('google', 'meta', 'linkedin') AND client_key IN (SELECT client_key FROM sync_client_targets)
    GROUP BY ALL
), reported AS (
    SELECT * FROM client_campaigns SEMI JOIN event_property_targets USING (client_key)
)
SELECT client_key, platform, campaign_id, spend::DOUBLE AS spend, clicks, coalesce(starts, 0) AS visits,
    CASE
        WHEN campaign_id = '' THEN 'untagged'
        WHEN spend IS NULL THEN 'unreported'
        WHEN clicks > 0 AND starts IS NULL THEN 'no_visits'
        ELSE 'ok'
    END AS finding
FROM reported FULL JOIN visited USING (client_key, platform, campaign_id)
