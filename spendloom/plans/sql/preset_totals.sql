-- Every account's totals for each preset.
WITH placed AS (
    SELECT *, metric_date BETWEEN range_start AND range_end AS inside,
        range_start - metric_date BETWEEN 1 AND range_end - range_start + 1 AS just_before
    FROM metrics_daily CROSS JOIN preset_ranges
)
SELECT source, account_id, preset, range_start, range_end, count(*) FILTER (inside) AS days_stored,
    sum(if(inside, spend, 0))::DOUBLE AS spend, sum(if(inside, clicks, 0))::BIGINT AS clicks,
    sum(if(inside, impressions, 0))::BIGINT AS impressions, sum(if(inside, conversions, 0))::DOUBLE AS conversions,
    sum(if(inside, conversion_value, 0))::DOUBLE AS conversion_value,
    coalesce(sum(clicks) FILTER (inside) / nullif(sum(impressions) FILTER (inside), 0), 0) AS ctr,
    sum(if(just_before, spend, 0))::DOUBLE AS previous_spend
FROM placed
GROUP BY ALL
