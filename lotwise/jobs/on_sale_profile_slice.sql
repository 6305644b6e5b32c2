-- Listings on sale: generation from the VIN (text rules when blank), ceramic brakes, and price against MSRP.
WITH l AS (
  SELECT listing_id, upper(trim(coalesce(vin_code, ''))) AS v, listing_year AS y,
         lower(coalesce(listing_model_detail, '')) AS t
  FROM listing_snapshot
), b AS (
  SELECT *, substr(v, 4, 3) = 'ZZZ' AS world,
         CASE WHEN substr(v, 4, 3) = 'ZZZ' THEN substr(v, 7, 1) || substr(v, 8, 1) || substr(v, 12, 1)
              ELSE '9' || substr(v, 8, 1) || substr(v, 12, 1) END AS base,
         substr(v, 10, 1) AS p10
  FROM l
), r AS (
  SELECT *,
    CASE
      WHEN base = '970' AND p10 IN ('9','A','B','C','D') THEN '970.1'
      WHEN base = '970' AND p10 IN ('E','F','G') THEN '970.2'
      WHEN base = '987' AND p10 IN ('5','6','7','8') THEN '987.1'
      WHEN base = '987' AND p10 IN ('9','A','B','C') THEN '987.2'
      WHEN base = '991' AND p10 IN ('C','D','E','F','G') THEN '991.1'
      WHEN base = '991' AND p10 IN ('H','J') THEN '991.2'
      WHEN base = '997' AND p10 IN ('4','5','6','7','8') THEN '997.1'
      WHEN base = '997' AND p10 IN ('9','A','B','C','D') THEN '997.2'
      WHEN base = '997' AND NOT world AND p10 IN ('E','F','G') THEN '997.2'
      WHEN base = '92A' AND p10 IN ('A','B','C','D','E') THEN '958.1'
      WHEN base = '92A' AND p10 IN ('F','G','H') THEN '958.2'
      WHEN base = '9PA' AND NOT world THEN '955'
      WHEN base = '9PA' THEN ''
      ELSE base
    END AS code,
    CASE
      WHEN p10 BETWEEN '1' AND '9' THEN 2000 + CAST(p10 AS INTEGER)
      WHEN p10 IN ('A','B','C','D','E','F','G','H') THEN 2010 + instr('ABCDEFGH', p10) - 1
      WHEN p10 IN ('J','K','L','M','N','P','R','S','T','V','W','X') THEN 2018 + instr('JKLMNPRSTVWX', p10) - 1
      ELSE 0
    END AS yr
  FROM b
), decoded AS (
SELECT listing_id,
  CASE
    WHEN v = '' THEN (
  CASE
    WHEN y IS NULL THEN ''
    WHEN y BETWEEN 2015 AND 2017 AND t LIKE '%cayenne%' THEN '958.2'
    WHEN y BETWEEN 2010 AND 2013 AND t LIKE '%cayenne%' THEN '958.1'
    WHEN y BETWEEN 2003 AND 2007 AND t LIKE '%cayenne%' THEN '955'
    WHEN y BETWEEN 2009 AND 2012 AND (t LIKE '%911%' OR t LIKE '%997%') THEN '997.2'
    WHEN y BETWEEN 2005 AND 2008 AND (t LIKE '%911%' OR t LIKE '%997%') THEN '997.1'
    WHEN y BETWEEN 1998 AND 2003 AND (t LIKE '%911%' OR t LIKE '%996%') THEN '996'
    WHEN y BETWEEN 1993 AND 1996 AND (t LIKE '%911%' OR t LIKE '%993%') THEN '993'
    WHEN y BETWEEN 2017 AND 2018 AND (t LIKE '%911%' OR t LIKE '%carrera%') THEN '991.2'
    WHEN y BETWEEN 2014 AND 2016 AND (t LIKE '%911%' OR t LIKE '%carrera%') THEN '991.1'
    WHEN y BETWEEN 2009 AND 2012 AND (t LIKE '%cayman%' OR t LIKE '%boxster%') THEN '987.2'
    WHEN y BETWEEN 2005 AND 2008 AND (t LIKE '%cayman%' OR t LIKE '%boxster%') THEN '987.1'
    WHEN y BETWEEN 1997 AND 2004 AND t LIKE '%boxster%' THEN '986'
    WHEN y BETWEEN 2017 AND 2019 AND (t LIKE '%cayman%' OR t LIKE '%boxster%') THEN '982'
    WHEN y BETWEEN 2013 AND 2016 AND (t LIKE '%cayman%' OR t LIKE '%boxster%') THEN '981'
    WHEN y BETWEEN 2003 AND 2007 AND t LIKE '%carrera gt%' THEN '980'
    WHEN y BETWEEN 2017 AND 2023 AND t LIKE '%panamera%' THEN '971'
    WHEN y BETWEEN 2014 AND 2016 AND t LIKE '%panamera%' THEN '970.2'
    WHEN y BETWEEN 2009 AND 2013 AND t LIKE '%panamera%' THEN '970.1'
    WHEN y BETWEEN 1992 AND 1995 AND t LIKE '%968%' THEN '968'
    WHEN y BETWEEN 1989 AND 1994 AND (t LIKE '%911%' OR t LIKE '%964%') THEN '964'
    WHEN y >= 2014 AND t LIKE '%macan%' THEN '95B'
    WHEN y BETWEEN 1985 AND 1991 AND (t LIKE '%951%' OR (t LIKE '%944%' AND t LIKE '%turbo%')) THEN '951'
    WHEN y BETWEEN 1982 AND 1991 AND t LIKE '%944%' THEN '944'
    WHEN y BETWEEN 1979 AND 1983 AND t LIKE '%924%' AND t LIKE '%turbo%' THEN '931'
    WHEN y BETWEEN 1975 AND 1989 AND (t LIKE '%930%' OR (t LIKE '%911%' AND t LIKE '%turbo%')) THEN '930'
    WHEN y BETWEEN 1977 AND 1995 AND t LIKE '%928%' THEN '928'
    WHEN y BETWEEN 1976 AND 1988 AND t LIKE '%924%' THEN '924'
    WHEN y BETWEEN 1964 AND 1989 AND t LIKE '%911%' THEN '911'
    ELSE ''
  END)
    WHEN length(v) < 17 THEN ''
    WHEN code IN ('911','924','928','930','931','944','951','95B','964','968','970.1','970.2','971','980','981','982',
                  '986','987.1','987.2','991.1','991.2','993','996','997.1','997.2','955','958.1','958.2') THEN code
    ELSE ''
  END AS generation,
  CASE WHEN length(v) >= 17 THEN CASE WHEN base = '964' OR yr > 2017 THEN yr - 30 ELSE yr END END AS model_year
FROM r
), opts AS (
  SELECT sheet_id, string_agg(lower(coalesce(value, '')), ',') AS o FROM sheet_option_snapshot GROUP BY sheet_id
)
SELECT l.listing_id, d.generation,
       CASE WHEN contains(coalesce(o.o, ''), 'ceramic') OR contains(coalesce(o.o, ''), 'pccb')
                 OR contains(lower(coalesce(l.listing_title, '')), 'pccb')
                 OR contains(lower(coalesce(l.listing_description, '')), 'pccb') THEN 1 ELSE 0 END AS pccb,
       CASE WHEN s.msrp > 0 AND l.price IS NOT NULL
            THEN CAST(trunc(CAST(l.price AS DOUBLE) / CAST(s.msrp AS DOUBLE) * 100) AS INTEGER) ELSE 0 END AS gap_to_msrp
FROM listing_snapshot l
JOIN decoded d ON d.listing_id = l.listing_id
LEFT JOIN sheet_snapshot s ON s.sheet_id = l.vin_id
LEFT JOIN opts o ON o.sheet_id = l.vin_id
WHERE l.active = 1 AND l.sold_state = 0
