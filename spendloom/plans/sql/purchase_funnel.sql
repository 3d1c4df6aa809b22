-- How many sessions of each channel reach each step of a purchase.
WITH times AS (
    SELECT project, dataset, user_pseudo_id, started_at,
        min(event_timestamp) FILTER (event_name = 'view_item') AS viewed_at,
        list(event_timestamp) FILTER (event_name = 'add_to_cart') AS carts,
        list(event_timestamp) FILTER (event_name = 'begin_checkout') AS checkouts,
        list(event_timestamp) FILTER (event_name = 'purchase') AS purchases
    FROM sessioned_events
    GROUP BY ALL
), steps AS (
    SELECT *, list_min(list_filter(carts, lambda moment: moment >= viewed_at)) AS carted_at,
        list_min(list_filter(checkouts, lambda moment: moment >= carted_at)) AS checked_out_at,
        list_min(list_filter(purchases, lambda moment: moment >= checked_out_at)) AS purchased_at
    FROM times
)
SELECT project, dataset, channel, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
    count(checked_out_at) AS checked_out, count(purchased_at) AS purchased
FROM steps JOIN web_sessions USING (project, dataset, user_pseudo_id, started_at)
GROUP BY ALL
