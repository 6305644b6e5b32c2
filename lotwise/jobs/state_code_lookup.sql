-- State names to two-letter codes ignoring case; unknown names pass through.
SELECT l.listing_id, CASE WHEN s.label IS NOT NULL THEN coalesce(s.value, '') ELSE l.state END AS state_code
FROM listing_snapshot l LEFT JOIN state_codes s ON lower(s.label) = lower(trim(l.state))
