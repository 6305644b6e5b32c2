-- Usable carmax detail pages.
SELECT page_id, run_id, search_term, page_no, url, fetched_at, body FROM captured_pages
WHERE source = 'carmax' AND kind = 'detail' AND status = 200 AND body IS NOT NULL
  AND trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
