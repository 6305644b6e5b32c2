-- Eligible VINs with neither a stored sheet nor a recorded lookup failure, with their listing counts.
WITH e AS (
  SELECT upper(trim(vin_code)) AS vin_code FROM listing_snapshot
  WHERE trim(coalesce(vin_code, '')) <> '' AND listing_year >= 2001
), s AS (
  SELECT upper(search_term) AS vin, regexp_matches(coalesce(body, ''), '<h1[\s>]', 'i') AS has_h1
  FROM captured_pages WHERE kind = 'sheet' AND status = 200
), failed AS (
  SELECT vin FROM s GROUP BY vin HAVING bool_or(NOT has_h1) AND NOT bool_or(has_h1)
)
SELECT vin_code, count(*) AS listings FROM e
WHERE vin_code NOT IN (SELECT vin FROM sheet_snapshot WHERE vin IS NOT NULL)
  AND vin_code NOT IN (SELECT vin FROM failed)
GROUP BY vin_code
