-- VIN-less or pre-2001 listings with a description, each with the profile of its group's first listing.
WITH g AS (
  SELECT listing_title, listing_description, arg_min_null(listing_id, (created, listing_id)) AS first_id,
         arg_min_null(pcf_id, (created, listing_id)) AS first_pcf
  FROM listing_snapshot GROUP BY listing_title, listing_description
)
SELECT l.listing_id, g.first_pcf AS reused_pcf_id, l.listing_id = g.first_id AS is_first
FROM listing_snapshot l
JOIN g ON g.listing_title IS NOT DISTINCT FROM l.listing_title AND g.listing_description = l.listing_description
WHERE (trim(coalesce(l.vin_code, '')) = '' OR l.listing_year < 2001)
  AND trim(coalesce(l.listing_description, '')) <> ''
