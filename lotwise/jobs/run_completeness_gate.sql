-- Per source run: how many expected searches were captured usable, how many extra terms, and whether complete.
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
  SELECT DISTINCT source, run_id FROM captured_pages
  WHERE kind = 'search' AND source IN ('carmax', 'autotrader', 'craigslist', 'rennlist', 'dealer', 'hemmings')
), got AS (
  SELECT DISTINCT source, run_id, search_term AS term FROM captured_pages
  WHERE kind = 'search' AND status = 200
    AND trim(coalesce(body, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), counts AS (
  SELECT r.source, r.run_id,
         (SELECT count(*) FROM expected e WHERE e.source = r.source) AS expected,
         (SELECT count(*) FROM got g JOIN expected e ON e.source = g.source AND e.term = g.term
          WHERE g.source = r.source AND g.run_id = r.run_id) AS captured,
         (SELECT count(*) FROM got g WHERE g.source = r.source AND g.run_id = r.run_id
            AND NOT EXISTS (SELECT 1 FROM expected e WHERE e.source = g.source AND e.term = g.term)) AS extra
  FROM runs r
)
SELECT source, run_id, CAST(expected AS INTEGER) AS expected, CAST(captured AS INTEGER) AS captured,
       CAST(extra AS INTEGER) AS extra, captured = expected AS complete
FROM counts
