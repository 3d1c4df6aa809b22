-- The six presets as of the default reporting day.
SELECT preset, range_start::DATE AS range_start, range_end::DATE AS range_end
FROM (VALUES
    ('LAST_7_DAYS', '2024-03-09', '2024-03-15'),
    ('LAST_30_DAYS', '2024-02-15', '2024-03-15'),
    ('LAST_90_DAYS', '2023-12-17', '2024-03-15'),
    ('LAST_180_DAYS', '2023-09-18', '2024-03-15'),
    ('THIS_MONTH', '2024-03-01', '2024-03-15'),
    ('LAST_MONTH', '2024-02-01', '2024-02-29')
) AS presets(preset, range_start, range_end)
