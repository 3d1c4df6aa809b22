-- Each action and action value of every Meta row, with how it is treated.
WITH actions AS (
    SELECT pull_id, row_no, list, unnest(json_extract(json_extract(item, list), '$[*]')) AS action
    FROM report_items, (VALUES ('actions'), ('action_values')) AS lists(list)
    WHERE platform = 'meta'
)
SELECT pull_id, row_no, list, lower(coalesce(action ->> 'action_type', '')) AS action_type, action ->> 'value' AS value,
    CASE
        WHEN regexp_matches(action_type,
            'link_click|landing_page_view|page_engagement|post_engagement|video_view|post_reaction|comment|like')
            THEN 'excluded'
        WHEN regexp_matches(action_type,
            'purchase|lead|complete_registration|submit_application|offsite_conversion|onsite_conversion')
            THEN 'counted'
        ELSE 'ignored'
    END AS treatment
FROM actions
