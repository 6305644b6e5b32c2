-- Leaf place names of the metro gazetteer per state, with the smallest metro shortcode naming each.
WITH leaf AS (
  SELECT state, shortcode, name FROM metro_gazetteer WHERE len(coalesce(subregions, [])) = 0
  UNION ALL
  SELECT m.state, m.shortcode, s.name
  FROM metro_gazetteer m, unnest(m.subregions) AS u(s) WHERE len(coalesce(s.neighborhoods, [])) = 0
  UNION ALL
  SELECT m.state, m.shortcode, n.name
  FROM metro_gazetteer m, unnest(m.subregions) AS u(s), unnest(s.neighborhoods) AS w(n)
)
SELECT state, lower(trim(name)) AS name_key, min(shortcode) AS metro FROM leaf
WHERE name IS NOT NULL GROUP BY 1, 2
