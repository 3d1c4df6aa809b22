-- The count and value of each action type in each Meta account's current campaign pull.
SELECT account_id, action_type, treatment,
    coalesce(sum(try_cast(value AS DECIMAL(28, 6))) FILTER (list = 'actions'), 0)::DOUBLE AS action_count,
    coalesce(sum(try_cast(value AS DECIMAL(28, 6))) FILTER (list = 'action_values'), 0)::DOUBLE AS action_value
FROM monthly_pulls JOIN meta_actions USING (pull_id)
WHERE resource = 'campaign'
GROUP BY ALL
