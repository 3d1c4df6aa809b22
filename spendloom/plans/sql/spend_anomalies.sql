-- The paid days whose spend is far from their weekday's median.
WITH judged AS (
    SELECT source, account_id, today.metric_date, today.spend, median(past.spend::DECIMAL(28, 7)) AS usual,
        count(*) AS history_days
    FROM paid_days today JOIN paid_days past USING (source, account_id)
    WHERE today.metric_date - past.metric_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT source, account_id, metric_date, if(spend > usual, 'spike', 'drop') AS kind, spend::DOUBLE AS spend,
    usual::DOUBLE AS usual_spend, history_days
FROM judged
WHERE history_days >= 4 AND usual > 0 AND (spend > 2 * usual OR 2 * spend < usual)
