-- Each visitor event with the time at which its session started.
WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY project, dataset, user_pseudo_id ORDER BY event_timestamp) AS gap
    FROM visitor_events
)
SELECT *, max(event_timestamp) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (
    PARTITION BY project, dataset, user_pseudo_id ORDER BY event_timestamp) AS started_at
FROM gaps
