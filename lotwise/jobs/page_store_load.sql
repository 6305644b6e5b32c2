-- Pages, late pages and body characters of each source, kind and run.
SELECT source, kind, run_id, count(*) AS pages, count(*) FILTER (WHERE fetched_at >= TIMESTAMP '2024-02-15') AS late_pages,
       CAST(sum(coalesce(length(body), 0)) AS BIGINT) AS characters
FROM captured_pages GROUP BY source, kind, run_id
