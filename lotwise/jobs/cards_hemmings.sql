-- One card per complete result block of usable hemmings search pages: link, headline, place, price and seller.
WITH p AS (
  SELECT page_id, run_id, search_term, regexp_extract_all(body, '<web-result[^>]*>(.*?)</web-result>', 1, 's') AS blocks
  FROM captured_pages WHERE source = 'hemmings' AND kind = 'search' AND status = 200
), e AS (
  SELECT page_id, run_id, search_term, unnest(range(len(blocks))) AS i, blocks FROM p
), f AS (
  SELECT page_id, run_id, search_term, CAST(i + 1 AS INTEGER) AS pos, blocks[i + 1] AS b FROM e
), g AS (
  SELECT page_id, run_id, search_term, pos,
         regexp_extract(b, '<a[^>]*href="([^"]*)"', 1) AS url,
         regexp_replace(regexp_extract(b, '<h3[^>]*class="headline"[^>]*>(.*?)</h3>', 1, 's'), '<[^>]*>', '', 'g') AS headline,
         trim(regexp_replace(regexp_extract(b, '<div class="location">(.*?)</div>', 1, 's'), '<[^>]*>', '', 'g')) AS place,
         trim(regexp_replace(regexp_extract(b, '<div class="price">(.*?)</div>', 1, 's'), '<[^>]*>', '', 'g')) AS price_text,
         trim(regexp_replace(regexp_extract(b, '<div class="seller">(.*?)</div>', 1, 's'), '<[^>]*>', '', 'g')) AS seller
  FROM f
)
SELECT page_id, run_id, search_term, pos, url,
       replace(replace(replace(replace(replace(replace(headline, '&quot;', '"'), '&apos;', ''''), '&lt;', '<'),
               '&gt;', '>'), '&nbsp;', chr(160)), '&amp;', '&') AS title,
       CASE WHEN contains(place, ',') THEN trim(left(place, length(place) - strpos(reverse(place), ','))) ELSE place END AS city,
       CASE WHEN contains(place, ',') THEN trim(right(place, strpos(reverse(place), ',') - 1)) ELSE '' END AS state,
       CASE WHEN contains(regexp_replace(price_text, '[^0-9.]', '', 'g'), '.')
              OR regexp_replace(price_text, '[^0-9.]', '', 'g') = '' THEN 0
            ELSE coalesce(TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS INTEGER), 0) END AS price,
       CASE WHEN seller = 'Private Seller' THEN 'Private Party'
            WHEN seller = '' AND price_text = 'Auction' THEN 'Auction'
            ELSE 'Dealership' END AS seller_type
FROM g
