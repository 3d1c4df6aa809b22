-- Every entity in a single lookup, a batch or a search, with its labels and schedule.
WITH entities AS (
    SELECT response_id, account_id, kind, entity_key AS key, document AS entity, document IS NOT NULL AS usable
    FROM linkedin_answers
    WHERE kind IN ('campaign_group', 'campaign', 'creative') AND entity_key != ''
    UNION ALL
    SELECT response_id, account_id, 'campaign_group', member.key, member.value, true
    FROM linkedin_answers, json_each(document, '$.results') AS member
    WHERE kind = 'group_batch' AND json_type(document, '$.results') = 'OBJECT'
    UNION ALL
    SELECT response_id, account_id, kind, member.key, member.value, true
    FROM linkedin_answers, json_each(document, '$.elements') AS member
    WHERE kind = 'group_search' AND json_type(document, '$.elements') = 'ARRAY'
)
SELECT *, coalesce(entity ->> 'name', '') AS name, coalesce(entity ->> 'status', '') AS status,
    list_transform(json_extract(entity, ['$.runSchedule.start', '$.runSchedule.end']), lambda value: CASE
        WHEN try_cast(value::VARCHAR AS DOUBLE) > 0 THEN strftime(epoch_ms(floor(value::DOUBLE)::BIGINT), '%Y-%m-%d')
        WHEN regexp_full_match(array_to_string(json_extract(value, ['year', 'month', 'day'])::VARCHAR[], ' '),
            '-?[1-9]\d* -?[1-9]\d* -?[1-9]\d*')
            THEN printf('%04d-%02d-%02d', (value -> 'year')::INT, (value -> 'month')::INT, (value -> 'day')::INT)
    END) AS schedule,
    coalesce(schedule[1], '') AS run_schedule_start, coalesce(schedule[2], '') AS run_schedule_end
FROM entities
