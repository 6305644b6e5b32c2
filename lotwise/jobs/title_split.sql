-- Titles split into up to four leading digits (year), a word (make), an optional word (model) and the rest (trim).
WITH m AS (
  SELECT listing_id,
         regexp_extract(listing_title, '^\s*(\d{1,4})(?:\s+(\S+))?(?:\s+(\S+))?(?:\s+(.*))?$', ['y', 'make', 'model', 'trim'], 's') AS g,
         regexp_matches(listing_title, '^\s*(\d{1,4})(?:\s+(\S+))?(?:\s+(\S+))?(?:\s+(.*))?$', 's') AS ok
  FROM listing_snapshot
)
SELECT listing_id,
       CASE WHEN ok THEN TRY_CAST(g.y AS INTEGER) END AS year,
       CASE WHEN ok THEN coalesce(g.make, '') ELSE '' END AS make,
       CASE WHEN ok THEN coalesce(g.model, '') ELSE '' END AS model,
       CASE WHEN ok THEN coalesce(g.trim, '') ELSE '' END AS trim
FROM m
