-- Each paid day with its trailing periods.
WITH pairs AS (
    SELECT source, account_id, today.metric_date, today.metric_date - past.metric_date AS age,
        today.month = past.month AS same_month, past.spend, past.clicks, past.impressions
    FROM paid_days today JOIN paid_days past USING (source, account_id)
    WHERE age BETWEEN 0 AND 30
)
SELECT source, account_id, metric_date, sum(spend) FILTER (age < 7)::DOUBLE AS spend_7d,
    count(*) FILTER (age < 7) AS days_7d,
    coalesce(sum(clicks) FILTER (age < 7) / nullif(sum(impressions) FILTER (age < 7), 0), 0) AS ctr_7d,
    sum(if(age BETWEEN 7 AND 13, spend, 0))::DOUBLE AS previous_spend_7d,
    sum(spend) FILTER (same_month)::DOUBLE AS spend_month_to_date
FROM pairs
GROUP BY ALL
