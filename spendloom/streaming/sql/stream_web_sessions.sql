-- Visitor sessions, from the events that came in time.
WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY project, dataset, user_pseudo_id ORDER BY event_timestamp) AS gap
    FROM visitor_events
    WHERE shard_date - event_timestamp::DATE <= 6
), sessioned AS (
    SELECT *, max(event_timestamp) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY project, dataset, user_pseudo_id ORDER BY event_timestamp) AS started_at
    FROM gaps
)
SELECT project, dataset, user_pseudo_id, started_at, max(event_timestamp) AS ended_at, count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views, count(*) FILTER (is_conversion) AS conversions
FROM sessioned
GROUP BY ALL
