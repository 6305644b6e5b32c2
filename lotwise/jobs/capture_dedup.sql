-- The first usable capture of each page within a run.
SELECT arg_min(page_id, (fetched_at, page_id)) AS page_id, run_id, source, url, min(fetched_at) AS fetched_at
FROM captured_pages
WHERE status = 200 AND trim(coalesce(body, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
GROUP BY run_id, source, url
