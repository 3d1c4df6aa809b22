-- How often and how much a day's figures moved, by its age when it was pulled again.
WITH steps AS (
    SELECT platform, (synced_at::DATE - metric_date)::INT AS age_days,
        spend::DECIMAL(28, 6) - lag(spend::DECIMAL(28, 6)) OVER pulls AS spend_step,
        conversions::DECIMAL(28, 6) - lag(conversions::DECIMAL(28, 6)) OVER pulls AS conversions_step,
        [clicks, impressions, conversion_value] != lag([clicks, impressions, conversion_value]) OVER pulls
            AS others_moved
    FROM pull_series
    WINDOW pulls AS (PARTITION BY platform, account_id, metric_date ORDER BY synced_at, pull_id)
)
SELECT platform, age_days, count(*) AS days_pulled_again,
    count(*) FILTER (spend_step != 0 OR conversions_step != 0 OR others_moved) AS days_revised,
    sum(abs(spend_step))::DOUBLE AS spend_moved, sum(abs(conversions_step))::DOUBLE AS conversions_moved,
    days_revised / days_pulled_again AS revised_share
FROM steps
WHERE spend_step IS NOT NULL
GROUP BY platform, age_days
