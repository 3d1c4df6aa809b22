-- Each browser with the cluster that shared logins tie it to.
WITH RECURSIVE logins AS (
    SELECT DISTINCT project, dataset, user_pseudo_id AS browser, nullif(user_id, '') AS login FROM visitor_events
), reached AS (
    SELECT project, dataset, browser AS user_pseudo_id, browser FROM logins
    UNION
    SELECT project, dataset, user_pseudo_id, onward.browser
    FROM reached JOIN logins USING (project, dataset, browser) JOIN logins onward USING (project, dataset, login)
)
SELECT project, dataset, user_pseudo_id, min(browser) AS cluster_id, count(DISTINCT browser) AS browsers,
    count(DISTINCT login) AS logins
FROM reached JOIN logins USING (project, dataset, browser)
GROUP BY ALL
