-- Forum dealer listings with 1 to 99 miles marked New.
SELECT listing_id,
       CASE WHEN site_id = 2 AND seller_type = 'Dealership' AND cond = 'Used' AND mileage BETWEEN 1 AND 99
            THEN 'New' ELSE cond END AS cond
FROM listing_snapshot
