-- One card per forum thread row with a title link on the first five result pages, with dealer and sold badges.
WITH p AS (
  SELECT page_id, run_id, search_term,
         list_slice(string_split_regex(regexp_extract(body, '<div id="threadslist">(.*)$', 1, 's'),
                                       '<div class="trow">'), 2, -1) AS rows_
  FROM captured_pages WHERE source = 'rennlist' AND kind = 'search' AND status = 200 AND page_no <= 5
), e AS (
  SELECT page_id, run_id, search_term, unnest(range(len(rows_))) AS i, rows_ FROM p
), linked AS (
  SELECT page_id, run_id, search_term, r, row_number() OVER (PARTITION BY page_id ORDER BY i) AS pos
  FROM (SELECT page_id, run_id, search_term, i, rows_[i + 1] AS r FROM e)
  WHERE regexp_matches(r, '<a[^>]*class="title"[^>]*href="[^"]*"[^>]*>.*?</a>', 's')
)
SELECT page_id, run_id, search_term, CAST(pos AS INTEGER) AS pos,
       regexp_extract(r, '<a[^>]*class="title"[^>]*href="([^"]*)"', 1) AS url,
       replace(replace(replace(replace(replace(replace(
         regexp_replace(regexp_extract(r, '<a[^>]*class="title"[^>]*>(.*?)</a>', 1, 's'), '<[^>]*>', '', 'g'),
         '&quot;', '"'), '&apos;', ''''), '&lt;', '<'), '&gt;', '>'), '&nbsp;', chr(160)), '&amp;', '&') AS title,
       coalesce(regexp_extract(r, '<span class="badge blue">(.*?)</span>', 1, 's'), '') AS badge,
       CASE WHEN regexp_matches(r, '<span class="highlight alert"') THEN 1 ELSE 0 END AS sold
FROM linked
