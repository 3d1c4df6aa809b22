-- Sessions per day in the past week's shards.
SELECT row_number() OVER (ORDER BY event_date NULLS FIRST) AS position, event_date,
    count(*) FILTER (event_name = 'session_start') AS sessions
FROM web_events
WHERE table_suffix BETWEEN '20240308' AND '20240315'
GROUP BY event_date
QUALIFY position <= 1000
