-- Each row of every good pull with its request, its date and its exact measures, assuming conversion support.
WITH dated AS (
    SELECT *,
        if(json_type(item, '$.dateRange.start') = 'OBJECT', item -> '$.dateRange.start', item -> 'dateRange') AS parts,
        CASE platform
            WHEN 'google' THEN trim(item ->> '$.segments.date', :white_space)
            WHEN 'meta' THEN left(item ->> 'date_start', 10)
            ELSE printf('%d-%02d-%02d', try_cast(parts ->> 'year' AS INT), try_cast(parts ->> 'month' AS INT),
                try_cast(parts ->> 'day' AS INT))
        END AS date_text
    FROM report_items
)
SELECT good_pulls.*, row_no, item, item_measures.* EXCLUDE (pull_id, row_no, readable),
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS metric_date
FROM good_pulls JOIN dated USING (pull_id) JOIN item_measures USING (pull_id, row_no)
