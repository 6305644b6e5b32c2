-- Stored adverts that are not sales on their site, with the first matching word.
WITH l AS (SELECT listing_id, site_id, lower(listing_title) AS t FROM listing_snapshot)
SELECT * FROM (
  SELECT listing_id, site_id,
    CASE
      WHEN site_id IN (1, 2, 3, 6) AND contains(t, 'wtb') THEN 'wtb'
      WHEN site_id IN (1, 2, 3, 6) AND contains(t, 'looking') THEN 'looking'
      WHEN site_id IN (1, 2, 3, 6) AND contains(t, 'want to buy') THEN 'want to buy'
      WHEN site_id IN (1, 2, 3, 6) AND contains(t, 'searching') THEN 'searching'
      WHEN site_id IN (1, 2, 3, 6) AND contains(t, 'wanted') THEN 'wanted'
      WHEN site_id IN (2, 3, 6) AND contains(t, 'scam') THEN 'scam'
      WHEN site_id = 1 AND contains(t, 'sold') THEN 'sold'
    END AS reason
  FROM l
) WHERE reason IS NOT NULL
