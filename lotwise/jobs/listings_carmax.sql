-- Conformed carmax listings from each detail page's embedded vehicle JSON and its location bubble.
WITH p AS (
  SELECT page_id, url,
         try_cast(regexp_extract(body, '<span[^>]*data-prop="vehicleInfo"[^>]*>(.*?)</span>', 1, 's') AS JSON) AS j,
         regexp_extract(body, '<div[^>]*class="(?:[^"]*\s)?info-bubble(?:\s[^"]*)?"[^>]*>(.*?)</div>', 1, 's') AS bubble
  FROM captured_pages
  WHERE source = 'carmax' AND kind = 'detail' AND status = 200
    AND trim(coalesce(body, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), v AS (
  SELECT page_id, url, j, trim(regexp_replace(bubble, '<[^>]*>', '', 'g')) AS place,
         json_extract_string(j, '$.Description') AS d
  FROM p WHERE j IS NOT NULL
)
SELECT page_id, url,
       upper(coalesce(json_extract_string(j, '$.Vin'), '')) AS vin,
       CAST(json_extract(j, '$.Year') AS INTEGER) AS listing_year,
       json_extract_string(j, '$.Model') AS model,
       json_extract_string(j, '$.Trim') AS trim,
       CAST(json_extract(j, '$.Mileage') AS INTEGER) AS mileage,
       CAST(json_extract(j, '$.Price') AS DOUBLE) AS price,
       d AS title,
       coalesce(list_reduce(list_prepend('', list_transform(
           coalesce(json_extract_string(j, '$.Features[*].DisplayText'), []),
           lambda f: coalesce(f, '') || chr(13) || chr(10) || ' ')), lambda a, b: a || b), '') AS description,
       CASE WHEN json_extract_string(j, '$.Transmission') = 'Automatic' THEN 'Auto' ELSE 'Manual' END AS transmission,
       json_extract_string(j, '$.DriveTrain') AS drivetrain,
       json_extract_string(j, '$.Size') AS engine_size,
       trim(split_part(coalesce(place, ''), ',', 1)) AS city,
       CASE WHEN contains(coalesce(place, ''), ',')
            THEN trim(substr(place, strpos(place, ',') + 1)) ELSE '' END AS state,
       CASE WHEN json_extract(j, '$.IsSold') = 'true' THEN 1 ELSE 0 END AS sold_state,
       1 AS active, 'Dealership' AS seller_type, 'Used' AS cond
FROM v
WHERE NOT (contains(lower(coalesce(d, '')), 'sold') OR contains(lower(coalesce(d, '')), 'wtb')
           OR contains(lower(coalesce(d, '')), 'looking') OR contains(lower(coalesce(d, '')), 'want to buy')
           OR contains(lower(coalesce(d, '')), 'searching') OR contains(lower(coalesce(d, '')), 'wanted'))
