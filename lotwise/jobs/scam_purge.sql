-- The listing table without titles that mention a scam.
SELECT listing_id, site_id, listing_title, pcf_id FROM listing_snapshot
WHERE listing_title IS NULL OR NOT contains(lower(listing_title), 'scam')
