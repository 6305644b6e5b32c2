-- Sheet id, MSRP, factory year and model by VIN; the lowest sheet id wins when a VIN repeats.
WITH s AS (
  SELECT upper(trim(vin)) AS v, arg_min(sheet_id, sheet_id) AS sheet_id
  FROM sheet_snapshot WHERE trim(vin) <> '' GROUP BY 1
)
SELECT l.listing_id, s.sheet_id, ss.msrp, ss.model_year, ss.model_detail
FROM listing_snapshot l
LEFT JOIN s ON s.v = upper(trim(l.vin_code)) AND trim(coalesce(l.vin_code, '')) <> ''
LEFT JOIN sheet_snapshot ss ON ss.sheet_id = s.sheet_id
