-- Listings with 100 or more miles marked Used.
SELECT listing_id, CASE WHEN mileage >= 100 THEN 'Used' ELSE cond END AS cond FROM listing_snapshot
