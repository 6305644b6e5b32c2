-- Used-stock cards of usable autotrader search pages that parse as JSON, new stock dropped.
WITH p AS (
  SELECT page_id, run_id, search_term, url, try_cast(body AS JSON) AS j
  FROM captured_pages WHERE source = 'autotrader' AND kind = 'search' AND status = 200
), e AS (
  SELECT page_id, run_id, search_term, url,
         unnest(range(CAST(coalesce(json_array_length(j, '$.listings'), 0) AS BIGINT))) AS i, j
  FROM p WHERE j IS NOT NULL
), f AS (
  SELECT page_id, run_id, search_term, url, i,
         json_extract_string(j, '$.listings[' || i || '].listingType') AS listing_type,
         json_extract_string(j, '$.listings[' || i || '].vdpSeoUrl') AS seo,
         json_extract_string(j, '$.listings[' || i || '].vin') AS vin,
         json_extract_string(j, '$.listings[' || i || '].derivedPrice') AS price_text,
         json_extract_string(j, '$.listings[' || i || '].title') AS title,
         json_extract_string(j, '$.listings[' || i || '].trim') AS trim,
         json_extract_string(j, '$.listings[' || i || '].modelCode') AS model_code,
         json_extract_string(j, '$.listings[' || i || '].colorExteriorSimple') AS color,
         json_extract_string(j, '$.listings[' || i || '].description') AS description
  FROM e
), c AS (
  SELECT *, replace(replace(coalesce(price_text, ''), '$', ''), ',', '') AS digits,
         CASE WHEN strpos(seo, '&zip') > 0
              THEN left(seo, length(seo) - strpos(reverse(seo), reverse('&zip')) - length('&zip') + 1)
              ELSE seo END AS path
  FROM f
)
SELECT page_id, run_id, search_term, CAST(i + 1 AS INTEGER) AS pos,
       'https://' || regexp_extract(url, '^[a-zA-Z]+://([^/:?#]+)', 1) || path AS url,
       upper(coalesce(vin, '')) AS vin,
       CASE WHEN regexp_matches(digits, '^[0-9]+$') THEN TRY_CAST(digits AS INTEGER) ELSE 0 END AS price,
       title, trim, model_code, color, description
FROM c
WHERE listing_type IS NULL OR NOT contains(lower(listing_type), 'new')
