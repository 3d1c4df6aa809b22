-- The request of each pull, as its lowest page states it.
SELECT pull_id, p.platform, resource, s.account_id, range_start, range_end, fetched_at::TIMESTAMP AS fetched_at,
    page_count, conversions_supported
FROM report_pages p JOIN account_spellings s ON s.platform = p.platform AND s.raw_id = p.account_id
QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY page_no) = 1
