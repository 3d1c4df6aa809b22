-- The audit of each property's shards of the last 30 days.
SELECT project, dataset, shard_date, count(*) AS row_count, count(DISTINCT e) AS distinct_rows,
    count(*) FILTER (metric_date IS NULL) AS invalid_dates, count(*) FILTER (metric_date < shard_date) AS late_rows,
    greatest(max(shard_date - metric_date), 0)::INT AS max_days_late
FROM dated_events e
WHERE shard_date BETWEEN '2024-02-15' AND '2024-03-15'
GROUP BY ALL
