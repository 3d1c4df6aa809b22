-- Each account's groups from the first source that yields any.
WITH scopes(origin, tier) AS (VALUES ('account', 1), ('global_account', 2), ('global_all', 3), ('global_active', 4)
), candidates AS (
    SELECT account_id, range_start - range_end AS tier, 'report_' || (range_end - range_start + 1) AS origin,
        0 AS element_no, id, name, status, '' AS run_schedule_start, '' AS run_schedule_end
    FROM linkedin_reported_groups
    WHERE range_end = '2024-03-15' AND range_end - range_start + 1 IN (180, 90, 30)
    UNION ALL
    SELECT account_id, 0, 'discovered', 0, id, name, status, run_schedule_start, run_schedule_end
    FROM linkedin_discovered_groups
    UNION ALL
    SELECT account_id, tier, origin, element_no, id, name, status, run_schedule_start, run_schedule_end
    FROM linkedin_group_search_rows JOIN scopes ON origin = scope
), dead_ends AS (
    SELECT account_id, tier
    FROM linkedin_lookups JOIN scopes ON origin = entity_key
    WHERE kind = 'group_search' AND tier <= 2 AND coalesce(json_array_length(document, '$.elements'), 0) = 0
), chosen AS (
    SELECT *
    FROM candidates c
    WHERE NOT EXISTS (FROM dead_ends WHERE account_id = c.account_id AND tier < c.tier)
    QUALIFY tier = min(tier) OVER (PARTITION BY account_id)
)
SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY lower(coalesce(nullif(name, ''), id)), element_no, id)
        AS position,
    origin, id, name, status, run_schedule_start, run_schedule_end
FROM chosen
