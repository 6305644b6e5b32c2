-- Each profile on sale with its cheapest priced offer, else its lowest listing, and the lowest build sheet it names.
WITH o AS (
  SELECT *, CASE WHEN price > 0 THEN price END AS asked FROM listing_snapshot WHERE active = 1 AND sold_state = 0
), best AS (
  SELECT *, row_number() OVER (PARTITION BY pcf_id ORDER BY asked NULLS LAST, listing_id) AS place FROM o
), n AS (
  SELECT pcf_id, count(*) AS offers FROM (SELECT DISTINCT pcf_id, site_id, listing_url FROM o) GROUP BY pcf_id
), s AS (
  SELECT pcf_id, min(sheet_id) AS sheet_id FROM o JOIN sheet_snapshot ON sheet_id = vin_id GROUP BY pcf_id
), t AS (
  SELECT sheet_id, string_agg(coalesce(value, '') || ',', '' ORDER BY option_row_id) AS options
  FROM sheet_option_snapshot GROUP BY sheet_id
)
SELECT p.profile_id, p.vid, p.model_number, p.body_type, b.listing_id, b.listing_title, b.listing_url, r.site_name, b.listing_year,
       b.mileage, b.asked AS price, n.offers, CASE WHEN m.msrp <> 0 THEN m.msrp END AS msrp, coalesce(t.options, '') AS options
FROM profile_snapshot p JOIN best b ON b.pcf_id = p.profile_id AND b.place = 1 JOIN n ON n.pcf_id = p.profile_id
LEFT JOIN s ON s.pcf_id = p.profile_id LEFT JOIN sheet_snapshot m ON m.sheet_id = s.sheet_id LEFT JOIN t ON t.sheet_id = s.sheet_id
LEFT JOIN site_registry r ON r.site_id = b.site_id
