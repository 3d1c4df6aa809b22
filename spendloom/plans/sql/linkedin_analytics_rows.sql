-- The typed rows of good LinkedIn pulls.
SELECT pull_id, row_no, account_id, resource, metric_date,
    list_filter(json_extract_string(item, '$.pivotValues[*]'), lambda urn: urn IS NOT NULL) AS pivot_values,
    spend::DOUBLE AS spend, clicks, impressions, if(conversions_supported, conversions, 0)::DOUBLE AS conversions,
    if(conversions_supported, conversion_value, 0)::DOUBLE AS conversion_value
FROM good_rows
WHERE platform = 'linkedin'
