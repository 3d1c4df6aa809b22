-- The default query: daily paid spend beside site sessions.
SELECT metric_date, sum(spend)::DOUBLE AS spend, sum(clicks)::BIGINT AS ad_clicks, (
    SELECT count(*)
    FROM dated_events
    WHERE metric_date = p.metric_date AND event_name = 'session_start' AND table_suffix NOT LIKE 'intraday%'
) AS sessions
FROM paid_days p
GROUP BY metric_date
ORDER BY metric_date DESC
LIMIT 1000
