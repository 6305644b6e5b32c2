-- Stored listing dates read as yyyy-MM-dd, else MM-dd-yyyy.
SELECT listing_id,
       CAST(coalesce(try_strptime(trim(listing_date), '%Y-%m-%d'),
                     try_strptime(trim(listing_date), '%m-%d-%Y')) AS DATE) AS listing_date
FROM listing_snapshot
