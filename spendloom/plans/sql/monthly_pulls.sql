-- The current pulls of the last 30 days.
SELECT * FROM current_pulls WHERE range_start = '2024-02-15' AND range_end = '2024-03-15'
