-- Asking price as a whole percent of the sheet MSRP, dividing first in double precision; 0 without a usable sheet.
SELECT l.listing_id,
       CASE WHEN s.msrp > 0 AND l.price IS NOT NULL
            THEN CAST(trunc(CAST(l.price AS DOUBLE) / CAST(s.msrp AS DOUBLE) * 100) AS INTEGER) ELSE 0 END AS gap_to_msrp
FROM listing_snapshot l LEFT JOIN sheet_snapshot s ON s.sheet_id = l.vin_id
