-- Row counts of the warehouse.
SELECT count(*) AS metrics_rows, count(*) FILTER (source = 'google') AS google_rows,
    count(*) FILTER (source = 'meta') AS meta_rows, count(*) FILTER (source = 'linkedin') AS linkedin_rows,
    count(*) FILTER (source = 'ga4') AS ga4_rows, (SELECT count(*) FROM upsert_snapshots) AS snapshot_rows
FROM metrics_daily
