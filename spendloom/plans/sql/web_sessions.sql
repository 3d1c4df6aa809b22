-- Each visitor session with its outcome and origin.
WITH described AS (
    SELECT *,
        nullif(lower(trim(traffic_source.source, :white_space)), '') || '/'
            || lower(trim(coalesce(traffic_source.medium, ''), :white_space)) AS channel,
        nullif(regexp_extract(
            list_filter(event_params, lambda parameter: parameter.key = 'page_location')[1].value.string_value,
            '^[^?#]*'), '') AS page
    FROM sessioned_events
)
SELECT project, dataset, user_pseudo_id, started_at, max(event_timestamp) AS ended_at, count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views, count(*) FILTER (is_conversion) AS conversions,
    coalesce(any_value(channel ORDER BY event_timestamp, channel), 'direct') AS channel,
    any_value(page ORDER BY event_timestamp, page) FILTER (event_name = 'page_view') AS landing_page,
    any_value(device_category ORDER BY event_timestamp, device_category) AS device_category
FROM described
GROUP BY ALL
