-- Carmax listings after its latest run: those whose URL the run did not see become sold and inactive.
WITH site AS (SELECT site_name FROM site_registry WHERE site_id = 1),
run AS (
  SELECT max(run_id) AS run_id FROM captured_pages WHERE source = (SELECT site_name FROM site)
), run_day AS (
  SELECT CAST(min(fetched_at) AS DATE) AS d FROM captured_pages
  WHERE source = (SELECT site_name FROM site) AND run_id = (SELECT run_id FROM run)
), seen AS (
  SELECT DISTINCT url FROM captured_pages
  WHERE source = (SELECT site_name FROM site) AND run_id = (SELECT run_id FROM run) AND kind = 'detail'
    AND status = 200
)
SELECT l.listing_id,
       CASE WHEN s.url IS NULL THEN 1 ELSE l.sold_state END AS sold_state,
       CASE WHEN s.url IS NULL THEN 0 ELSE l.active END AS active,
       CASE WHEN s.url IS NULL AND l.sold_state = 0 THEN strftime((SELECT d FROM run_day), '%Y-%m-%d')
            ELSE l.sold_date END AS sold_date
FROM listing_snapshot l LEFT JOIN seen s ON s.url = l.listing_url
WHERE l.site_id = 1
