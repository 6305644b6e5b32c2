-- Profiles' ceramic-brake flag, set when a listing's text or its sheet's options mention it; never cleared.
WITH hit AS (
  SELECT DISTINCT l.pcf_id FROM listing_snapshot l
  WHERE contains(lower(l.listing_title), 'pccb') OR contains(lower(l.listing_description), 'pccb')
     OR EXISTS (SELECT 1 FROM sheet_option_snapshot o WHERE o.sheet_id = l.vin_id
                AND (contains(lower(o.value), 'ceramic') OR contains(lower(o.value), 'pccb')))
)
SELECT p.profile_id, CASE WHEN p.pccb = 1 OR h.pcf_id IS NOT NULL THEN 1 ELSE p.pccb END AS pccb
FROM profile_snapshot p LEFT JOIN hit h ON h.pcf_id = p.profile_id
