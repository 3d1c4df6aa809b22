-- Every event with its shard's day and its own date, each null unless valid.
SELECT * REPLACE (event_timestamp::TIMESTAMP AS event_timestamp),
    CASE WHEN regexp_full_match(table_suffix, '\d{8}') THEN try_strptime(table_suffix, '%Y%m%d')::DATE END
        AS shard_date,
    CASE WHEN regexp_full_match(event_date, '\d{8}') THEN try_strptime(event_date, '%Y%m%d')::DATE END AS metric_date,
    coalesce(event_name IN ('purchase', 'generate_lead', 'sign_up', 'form_submit'), false) AS is_conversion
FROM web_events
