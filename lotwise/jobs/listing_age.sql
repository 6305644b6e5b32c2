-- Days from the listing date of each vehicle's first stored listing to 2024-04-01.
WITH k AS (
  SELECT listing_id, created, listing_date,
         CASE WHEN trim(coalesce(vin_code, '')) = '' THEN 'U' || listing_url ELSE 'V' || upper(trim(vin_code)) END AS vkey
  FROM listing_snapshot
), f AS (
  SELECT vkey, arg_min_null(listing_date, (created, listing_id)) AS first_date FROM k GROUP BY vkey
)
SELECT k.listing_id,
       CAST(date_diff('day', CAST(coalesce(try_strptime(trim(f.first_date), '%Y-%m-%d'),
                                           try_strptime(trim(f.first_date), '%m-%d-%Y')) AS DATE),
                      DATE '2024-04-01') AS INTEGER) AS age_days
FROM k JOIN f USING (vkey)
