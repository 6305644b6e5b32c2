-- Listings kept after deleting the profiles of generation 997.1 and their listings.
SELECT listing_id, pcf_id FROM listing_snapshot l
WHERE NOT EXISTS (SELECT 1 FROM profile_snapshot p WHERE p.profile_id = l.pcf_id AND p.model_number = '997.1')
