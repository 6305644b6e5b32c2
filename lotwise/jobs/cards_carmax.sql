-- One card per element of the Results array of usable carmax search pages that parse as JSON.
WITH p AS (
  SELECT page_id, run_id, search_term, page_no, url, try_cast(body AS JSON) AS j
  FROM captured_pages WHERE source = 'carmax' AND kind = 'search' AND status = 200
), e AS (
  SELECT page_id, run_id, search_term, page_no, url, j, unnest(range(CAST(json_array_length(j, '$.Results') AS BIGINT))) AS i
  FROM p WHERE j IS NOT NULL
)
SELECT page_id, run_id, search_term, page_no, CAST(i + 1 AS INTEGER) AS pos,
       CAST(json_extract(j, '$.Results[' || i || '].StockNumber') AS BIGINT) AS stock_number,
       'https://' || regexp_extract(url, '^[a-zA-Z]+://([^/:?#]+)', 1) || '/car/'
         || CAST(CAST(json_extract(j, '$.Results[' || i || '].StockNumber') AS BIGINT) AS VARCHAR) AS url,
       CAST(json_extract(j, '$.ResultCount') AS INTEGER) AS total
FROM e
WHERE json_extract(j, '$.Results[' || i || '].StockNumber') IS NOT NULL
  AND json_type(json_extract(j, '$.Results[' || i || '].StockNumber')) <> 'NULL'
