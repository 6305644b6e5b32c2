-- New build sheets from the seed export: one per unstored VIN, header attributes taken from its option rows.
WITH s AS (
  SELECT upper(trim(vin)) AS vin, min(old_id) AS old_id, arg_min_null(title, old_id) AS title,
         arg_min_null(msrp, old_id) AS msrp
  FROM seed_vins WHERE trim(coalesce(vin, '')) <> '' GROUP BY 1
), fresh AS (
  SELECT * FROM s WHERE vin NOT IN (SELECT upper(trim(vin)) FROM sheet_snapshot WHERE vin IS NOT NULL)
), o AS (
  SELECT old_id, code, arg_max(CASE WHEN overflow IS NOT NULL THEN value || ',' || overflow ELSE value END, row_id) AS v
  FROM seed_options GROUP BY old_id, code
), n AS (
  SELECT old_id, count(*) AS option_count FROM seed_options
  WHERE code NOT IN ('Division:', 'Commission #:', '&nbsp;', 'VIN:', 'Price:', 'Prod Month:', 'Warranty Start:',
                     'Exterior:', 'Interior:')
  GROUP BY old_id
)
SELECT f.vin,
       CASE WHEN regexp_matches(f.title, '\d{4}\s\S+\s', 's')
            THEN CAST(regexp_extract(f.title, '(\d{4})\s\S+\s', 1, 's') AS INTEGER) ELSE 0 END AS model_year,
       CASE WHEN regexp_matches(f.title, '\d{4}\s\S+\s', 's')
            THEN regexp_extract(f.title, '\d{4}\s(\S+\s.*)$', 1, 's') ELSE '' END AS model_detail,
       TRY_CAST(replace(replace(f.msrp, '$', ''), ',', '') AS DECIMAL(12, 2)) AS msrp,
       coalesce((SELECT v FROM o WHERE o.old_id = f.old_id AND code = 'Exterior:'), '') AS color,
       coalesce((SELECT v FROM o WHERE o.old_id = f.old_id AND code = 'Interior:'), '') AS interior,
       coalesce((SELECT v FROM o WHERE o.old_id = f.old_id AND code = 'Warranty Start:'), '') AS warranty_start,
       CAST(try_strptime((SELECT trim(v) FROM o WHERE o.old_id = f.old_id AND code = 'Prod Month:'), '%m/%Y') AS DATE)
         AS production_month,
       CAST(coalesce(n.option_count, 0) AS INTEGER) AS option_count
FROM fresh f LEFT JOIN n ON n.old_id = f.old_id
