-- Profiles' model number from the text rules over their VIN-less listings; the highest listing id with a result wins.
WITH l AS (
  SELECT listing_id, pcf_id, listing_year AS y,
         lower(coalesce(CASE WHEN site_id = 3 THEN listing_model ELSE listing_model_detail END, '')) AS t
  FROM listing_snapshot WHERE trim(coalesce(vin_code, '')) = ''
), g AS (
  SELECT listing_id, pcf_id,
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
  END AS generation
  FROM l
), best AS (
  SELECT pcf_id, arg_max(generation, listing_id) AS code FROM g WHERE generation <> '' GROUP BY pcf_id
)
SELECT p.profile_id, coalesce(b.code, p.model_number) AS model_number
FROM profile_snapshot p LEFT JOIN best b ON b.pcf_id = p.profile_id
