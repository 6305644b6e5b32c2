-- One card per inventory link of usable dealer search pages, made absolute with the dealer's domain.
WITH p AS (
  SELECT page_id, run_id, search_term, page_no,
         TRY_CAST(regexp_extract(body, '[0-9]+\s+to\s+[0-9]+\s+of\s+([0-9]+)', 1) AS INTEGER) AS total,
         list_slice(string_split_regex(body, '<div[^>]*class="(?:[^"]*\s)?vehicle-listing-ymm(?:\s[^"]*)?"[^>]*>'),
                    2, -1) AS blocks
  FROM captured_pages WHERE source = 'dealer' AND kind = 'search' AND status = 200
), b AS (
  SELECT page_id, run_id, search_term, page_no, total, i, split_part(blocks[i + 1], '</div>', 1) AS blk
  FROM (SELECT *, unnest(range(len(blocks))) AS i FROM p)
), l AS (
  SELECT page_id, run_id, search_term, page_no, total, i, j,
         regexp_extract_all(blk, '<a[^>]*href="([^"]*)"[^>]*>.*?</a>', 1, 's')[j + 1] AS href,
         regexp_extract_all(blk, '<a[^>]*href="[^"]*"[^>]*>(.*?)</a>', 1, 's')[j + 1] AS link_html
  FROM (SELECT *, unnest(range(len(regexp_extract_all(blk, '<a[^>]*href="[^"]*"[^>]*>.*?</a>', 0, 's')))) AS j FROM b)
)
SELECT page_id, run_id, search_term,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY i, j) AS INTEGER) AS pos,
       CASE WHEN starts_with(href, '/') THEN 'https://' || search_term || href ELSE href END AS url,
       replace(replace(replace(replace(replace(replace(regexp_replace(link_html, '<[^>]*>', '', 'g'), '&quot;', '"'),
               '&apos;', ''''), '&lt;', '<'), '&gt;', '>'), '&nbsp;', chr(160)), '&amp;', '&') AS title,
       total
FROM l
