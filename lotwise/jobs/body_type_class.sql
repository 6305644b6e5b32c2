-- Body type by model-detail keyword of the sheet or the listing, the last keyword in rule order winning.
WITH d AS (
  SELECT l.listing_id, lower(coalesce(s.model_detail, '')) AS a, lower(coalesce(l.listing_model_detail, '')) AS b
  FROM listing_snapshot l LEFT JOIN sheet_snapshot s ON s.sheet_id = l.vin_id
), h AS (
  SELECT listing_id, list_transform(
    ['cayenne','boxster','cayman','panamera','macan','cabrio','coupe','roadster','spyder','speedster','targa',
     'gt1','gt2','gt3','gt4',' gt ','america','cup','914','924','928','942','gtr','944','911','959','968','912','356'],
    lambda k: CASE WHEN contains(a, k) OR contains(b, k) THEN k END) AS hits
  FROM d
), last AS (
  SELECT listing_id, list_filter(hits, lambda x: x IS NOT NULL) AS m FROM h
)
SELECT listing_id,
  CASE m[-1]
    WHEN 'cayenne' THEN 'SUV' WHEN 'boxster' THEN 'Convertible' WHEN 'cayman' THEN 'Coupe'
    WHEN 'panamera' THEN 'Sedan' WHEN 'macan' THEN 'Crossover' WHEN 'cabrio' THEN 'Convertible'
    WHEN 'coupe' THEN 'Coupe' WHEN 'roadster' THEN 'Roadster' WHEN 'spyder' THEN 'Spyder'
    WHEN 'speedster' THEN 'Convertible' WHEN 'targa' THEN 'Targa' WHEN '914' THEN 'Targa'
    ELSE CASE WHEN len(m) = 0 THEN '' ELSE 'Coupe' END
  END AS body_type
FROM last
