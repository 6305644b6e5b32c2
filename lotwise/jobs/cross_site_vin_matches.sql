-- VINs listed on two or more sites, with the sorted site ids, listing count and distinct profiles.
SELECT upper(trim(vin_code)) AS vin, list_sort(list(DISTINCT site_id)) AS sites, count(*) AS listings,
       count(DISTINCT pcf_id) AS profiles
FROM listing_snapshot WHERE trim(coalesce(vin_code, '')) <> ''
GROUP BY 1 HAVING count(DISTINCT site_id) >= 2
