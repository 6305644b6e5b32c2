-- Each registered source with the time of its latest captured page, else its registry value.
SELECT r.site_id, r.site_name, coalesce(p.last, r.updated) AS updated
FROM site_registry r LEFT JOIN (SELECT source, max(fetched_at) AS last FROM captured_pages GROUP BY source) p
  ON p.source = r.site_name
