-- Views, entrances, exits and engagement of each page in the shards of the last 30 days.
WITH marked AS (
    SELECT project, dataset, user_pseudo_id, event_timestamp, event_name,
        nullif(regexp_extract(
            list_filter(event_params, lambda parameter: parameter.key = 'page_location')[1].value.string_value,
            '^[^?#]*'), '') AS page,
        list_filter(event_params, lambda parameter: parameter.key = 'engagement_time_msec')[1].value.int_value AS msec,
        event_timestamp > INTERVAL 30 MINUTES + lag(event_timestamp) OVER in_time AS after_gap
    FROM visitor_events
    WHERE table_suffix BETWEEN '20240215' AND '20240315'
    WINDOW in_time AS (PARTITION BY project, dataset, user_pseudo_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, event_name = 'page_view' AND page IS NOT NULL AS is_view,
        count(*) FILTER (after_gap) OVER (PARTITION BY project, dataset, user_pseudo_id ORDER BY event_timestamp) AS visit
    FROM marked
), visits AS (
    SELECT project, dataset, first(page ORDER BY event_timestamp, page) FILTER (is_view) AS entrance,
        first(page ORDER BY event_timestamp DESC, page) FILTER (is_view) AS departure,
        bool_or(event_name IN ('purchase', 'generate_lead', 'sign_up', 'form_submit')) AS converted
    FROM numbered
    GROUP BY project, dataset, user_pseudo_id, visit
), seen AS (
    SELECT project, dataset, page, count(*) FILTER (is_view) AS views,
        count(DISTINCT user_pseudo_id) FILTER (is_view) AS visitors, coalesce(sum(msec), 0) / 1000 AS engagement_seconds
    FROM numbered
    GROUP BY ALL
), entered AS (
    SELECT project, dataset, entrance AS page, count(*) AS began, count(*) FILTER (converted) AS won
    FROM visits
    GROUP BY ALL
), departed AS (
    SELECT project, dataset, departure AS page, count(*) AS ended FROM visits GROUP BY ALL
)
SELECT project, dataset, page, views, visitors, coalesce(began, 0) AS entrances, coalesce(ended, 0) AS exits,
    coalesce(won, 0) AS converted_entrances, engagement_seconds
FROM seen LEFT JOIN entered USING (project, dataset, page) LEFT JOIN departed USING (project, dataset, page)
WHERE views > 0
