-- The date range that each logged request's preset meant on its day.
WITH named AS (
    SELECT request_id, requested_at::DATE AS as_of,
        replace(upper(trim(coalesce(nullif(arguments ->> 'date_range', ''), 'LAST_30_DAYS'), :white_space)), '-',
            '_') AS name
    FROM readable_requests
    WHERE json_exists(arguments, '$.date_range')
)
SELECT request_id, as_of, coalesce(p.preset, 'LAST_30_DAYS') AS preset, p.preset IS NOT NULL AS known,
    CASE name
        WHEN 'LAST_7_DAYS' THEN as_of - 6
        WHEN 'LAST_90_DAYS' THEN as_of - 89
        WHEN 'LAST_180_DAYS' THEN as_of - 179
        WHEN 'THIS_MONTH' THEN date_trunc('month', as_of)::DATE
        WHEN 'LAST_MONTH' THEN (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE
        ELSE as_of - 29
    END AS range_start,
    if(name = 'LAST_MONTH', date_trunc('month', as_of)::DATE - 1, as_of) AS range_end
FROM named LEFT JOIN preset_ranges p ON p.preset = name
