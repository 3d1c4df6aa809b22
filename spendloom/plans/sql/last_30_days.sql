-- The 30 days that end on the default reporting day.
SELECT DATE '2024-03-15' - unnest(range(30))::INT AS metric_date
