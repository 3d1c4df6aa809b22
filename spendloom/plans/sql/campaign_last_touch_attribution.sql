-- Each client's site conversions by the campaign that last brought the visitor.
WITH touches AS (
    SELECT project, dataset, user_pseudo_id, event_timestamp AS touched_at,
        lower(trim(traffic_source.source, :white_space)) AS platform,
        trim(traffic_source.campaign_id, :white_space) AS campaign_id
    FROM visitor_events
    WHERE platform IN ('google', 'meta', 'linkedin') AND campaign_id != ''
), converted AS (
    SELECT *, row_number() OVER () AS conversion_no,
        list_filter(event_params, lambda parameter: parameter.key = 'value')[1].value AS value
    FROM visitor_events
    WHERE is_conversion AND event_timestamp::DATE BETWEEN '2024-02-15' AND '2024-03-15'
), credited AS (
    SELECT c.project, c.dataset, coalesce(platform, 'none') AS platform, coalesce(campaign_id, '') AS campaign_id,
        coalesce(value.double_value, value.int_value, 0)::VARCHAR::DECIMAL(28, 6) AS revenue
    FROM converted c LEFT JOIN touches t ON t.project = c.project AND t.dataset = c.dataset
        AND t.user_pseudo_id = c.user_pseudo_id
        AND touched_at BETWEEN event_timestamp - INTERVAL 720 HOUR AND event_timestamp
    QUALIFY row_number() OVER (PARTITION BY conversion_no ORDER BY touched_at DESC, t.platform, t.campaign_id) = 1
)
SELECT client_key, platform, campaign_id, count(*) AS conversions, sum(revenue)::DOUBLE AS revenue, spend
FROM credited
    JOIN event_property_targets USING (project, dataset)
    LEFT JOIN client_campaigns USING (client_key, platform, campaign_id)
GROUP BY ALL
