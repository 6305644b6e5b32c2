-- VINs whose usable sheet pages all lack a heading, with the first failure time.
WITH s AS (
  SELECT upper(search_term) AS vin, fetched_at, regexp_matches(coalesce(body, ''), '<h1[\s>]', 'i') AS has_h1
  FROM captured_pages WHERE kind = 'sheet' AND status = 200
)
SELECT vin AS vin_code, min(fetched_at) FILTER (WHERE NOT has_h1) AS first_failed_at
FROM s GROUP BY vin HAVING bool_or(NOT has_h1) AND NOT bool_or(has_h1)
