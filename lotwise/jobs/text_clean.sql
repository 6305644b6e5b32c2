-- Stored descriptions with CR, LF and tab deleted, trimmed, and placeholder values blanked.
WITH c AS (
  SELECT listing_id,
         trim(regexp_replace(listing_description, '[\r\n\t]', '', 'g'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v
  FROM listing_snapshot
)
SELECT listing_id,
       CASE WHEN lower(v) IN ('unavailable', 'not specified', '0') THEN '' ELSE v END AS clean
FROM c
