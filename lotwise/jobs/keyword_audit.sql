-- Listings whose text mentions 718, or else whose sheet model does.
SELECT l.listing_id,
       CASE WHEN contains(lower(l.listing_title), '718') OR contains(lower(l.listing_model_detail), '718')
                 OR contains(lower(l.listing_description), '718') THEN 'listing' ELSE 'sheet' END AS matched_on
FROM listing_snapshot l LEFT JOIN sheet_snapshot s ON s.sheet_id = l.vin_id
WHERE contains(lower(l.listing_title), '718') OR contains(lower(l.listing_model_detail), '718')
   OR contains(lower(l.listing_description), '718') OR contains(lower(s.model_detail), '718')
