-- One row per good daily pull and day of its range.
WITH counted AS (
    SELECT *, platform != 'linkedin' OR conversions_supported AS converts
    FROM good_rows
    QUALIFY platform != 'meta' OR row_number() OVER (PARTITION BY pull_id, metric_date ORDER BY row_no DESC) = 1
), days AS (
    SELECT pull_id, platform, account_id, fetched_at,
        range_start + unnest(range(range_end - range_start + 1))::INT AS metric_date
    FROM good_pulls
    WHERE resource = 'daily'
)
SELECT days.platform, days.account_id, metric_date, coalesce(sum(spend), 0)::DOUBLE AS spend,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(conversions) FILTER (converts), 0)::DOUBLE AS conversions,
    coalesce(sum(conversion_value) FILTER (converts), 0)::DOUBLE AS conversion_value,
    days.fetched_at AS synced_at, pull_id
FROM days LEFT JOIN counted USING (pull_id, metric_date)
GROUP BY ALL
