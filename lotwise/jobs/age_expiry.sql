-- Forum listings dated six calendar months or more before 2024-04-01 become sold and inactive.
WITH l AS (
  SELECT *, CAST(coalesce(try_strptime(trim(listing_date), '%Y-%m-%d'),
                          try_strptime(trim(listing_date), '%m-%d-%Y')) AS DATE) AS d
  FROM listing_snapshot
), e AS (
  SELECT *, site_id = 2 AND d <= CAST(DATE '2024-04-01' - INTERVAL 6 MONTH AS DATE) AS expire FROM l
)
SELECT listing_id,
       CASE WHEN expire THEN 1 ELSE sold_state END AS sold_state,
       CASE WHEN expire THEN 0 ELSE active END AS active,
       CASE WHEN expire AND sold_state IS DISTINCT FROM 1 THEN '2024-04-01' ELSE sold_date END AS sold_date
FROM e
