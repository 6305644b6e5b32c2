-- Distinct non-blank city and state names of carmax listings.
SELECT DISTINCT 'city' AS kind, trim(city) AS name FROM listing_snapshot WHERE site_id = 1 AND trim(coalesce(city, '')) <> ''
UNION
SELECT DISTINCT 'state', trim(state) FROM listing_snapshot WHERE site_id = 1 AND trim(coalesce(state, '')) <> ''
