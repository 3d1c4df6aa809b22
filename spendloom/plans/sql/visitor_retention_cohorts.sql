-- How many of each cohort's visitors come back in each week.
WITH cohorts AS (
    SELECT project, dataset, user_pseudo_id, date_trunc('week', min(started_at))::DATE AS cohort_week,
        arg_min(channel, started_at) AS channel
    FROM web_sessions
    GROUP BY ALL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY project, dataset, cohort_week, channel) AS cohort_size FROM cohorts
)
SELECT project, dataset, cohort_week, sized.channel, ((started_at::DATE - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT user_pseudo_id) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM sized JOIN web_sessions USING (project, dataset, user_pseudo_id)
GROUP BY project, dataset, cohort_week, sized.channel, weeks_later, cohort_size
