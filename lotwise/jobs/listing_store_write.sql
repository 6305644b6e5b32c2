-- The carmax rows of the site-partitioned listing store.
SELECT listing_id, site_id, vin_code, listing_url, listing_title, price, listing_date, sold_state, active, pcf_id, vin_id
FROM listing_snapshot WHERE site_id = 1
