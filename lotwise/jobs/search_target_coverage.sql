-- Every expected search term of each source against every run of that source, with the usable pages captured.
WITH zips AS (
  SELECT source, lpad(CAST(z AS VARCHAR), 5, '0') AS term
  FROM search_targets, range(CAST(value_from AS INTEGER), CAST(value_to AS INTEGER)) AS r(z)
  WHERE kind = 'zip_range' AND CAST(value_to AS INTEGER) > CAST(value_from AS INTEGER)
), lists AS (
  SELECT source, trim(piece, ' ' || chr(9) || chr(10) || chr(13)) AS term
  FROM search_targets, unnest(string_split(value_from, ',')) AS u(piece)
  WHERE source IN ('carmax', 'hemmings', 'rennlist')
), expected AS (
  SELECT DISTINCT source, term FROM zips WHERE source = 'autotrader'
  UNION SELECT DISTINCT source, value_from FROM search_targets WHERE source IN ('craigslist', 'dealer')
  UNION SELECT DISTINCT source, term FROM lists WHERE term <> ''
), runs AS (
  SELECT DISTINCT source, run_id FROM captured_pages WHERE kind = 'search'
), got AS (
  SELECT source, run_id, search_term AS term, count(*) AS pages FROM captured_pages
  WHERE kind = 'search' AND status = 200
    AND trim(coalesce(body, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
  GROUP BY ALL
)
SELECT e.source, e.term, r.run_id, g.pages IS NOT NULL AS captured, coalesce(g.pages, 0) AS pages
FROM expected e JOIN runs r ON r.source = e.source
LEFT JOIN got g ON g.source = e.source AND g.run_id = r.run_id AND g.term = e.term
