-- Captured pages that cannot be used, with the reason.
SELECT page_id, source, kind, status,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'status' ELSE 'empty' END AS reason
FROM captured_pages
WHERE status IS DISTINCT FROM 200
   OR trim(coalesce(body, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
