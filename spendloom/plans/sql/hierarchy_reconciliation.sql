-- Whether each level of an account adds up to its own spend.
WITH levels AS (
    SELECT platform, account_id, p.resource, t.spend AS own, coalesce(sum(m.spend), 0) AS summed,
        count(row_no) AS child_rows
    FROM monthly_pulls p
        JOIN account_totals t USING (platform, account_id, range_start, range_end)
        LEFT JOIN item_measures m ON m.pull_id = p.pull_id
    WHERE platform = 'meta' AND p.resource IN ('campaign', 'adset')
        OR platform = 'linkedin' AND p.resource IN ('campaign_group', 'campaign', 'creative')
    GROUP BY ALL
)
SELECT platform, account_id, resource, own::DOUBLE AS account_spend, summed::DOUBLE AS child_spend, child_rows,
    (summed - own)::DOUBLE AS difference, 100 * abs(summed - own) <= abs(own) AS balanced
FROM levels
