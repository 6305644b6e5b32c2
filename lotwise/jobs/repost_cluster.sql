-- Members of (title, non-blank description) groups that have a VIN-less member, with the first member's profile.
WITH g AS (
  SELECT listing_title, listing_description, arg_min_null(pcf_id, (created, listing_id)) AS first_pcf,
         bool_or(trim(coalesce(vin_code, '')) = '') AS any_blank
  FROM listing_snapshot WHERE trim(coalesce(listing_description, '')) <> ''
  GROUP BY listing_title, listing_description
)
SELECT l.listing_id, g.first_pcf AS pcf_id
FROM listing_snapshot l
JOIN g ON g.listing_title IS NOT DISTINCT FROM l.listing_title AND g.listing_description = l.listing_description
WHERE g.any_blank
