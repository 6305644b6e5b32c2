-- Seed option rows moved to their VIN, header and filler labels dropped, overflow joined back with a comma.
SELECT o.row_id, upper(trim(v.vin)) AS vin, o.code,
       CASE WHEN o.overflow IS NOT NULL THEN o.value || ',' || o.overflow ELSE o.value END AS value
FROM seed_options o JOIN seed_vins v ON v.old_id = o.old_id
WHERE o.code NOT IN ('Division:', 'Commission #:', '&nbsp;', 'VIN:', 'Price:', 'Prod Month:', 'Warranty Start:',
                     'Exterior:', 'Interior:')
