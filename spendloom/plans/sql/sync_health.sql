-- How reliably each account's daily pulls succeed.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY platform, account_id ORDER BY fetched_at, pull_id) AS number
    FROM validate_pulls
    WHERE resource = 'daily'
), streaks AS (
    SELECT *, number - coalesce(
        max(number) FILTER (verdict = 'good') OVER (PARTITION BY platform, account_id ORDER BY number), 0) AS failures
    FROM numbered
)
SELECT platform, account_id, count(*) AS pulls, count(*) FILTER (verdict = 'good') AS good_pulls,
    arg_max(verdict, number) AS last_verdict, max(fetched_at) FILTER (verdict = 'good') AS last_good_at,
    arg_max(failures, number) AS current_failures, max(failures) AS longest_failures
FROM streaks
GROUP BY ALL
