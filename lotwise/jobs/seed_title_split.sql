-- Seed titles: four digits, one whitespace, a word and one whitespace give the year and the rest of the title.
SELECT old_id,
       CASE WHEN regexp_matches(title, '\d{4}\s\S+\s', 's')
            THEN CAST(regexp_extract(title, '(\d{4})\s\S+\s', 1, 's') AS INTEGER) ELSE 0 END AS model_year,
       CASE WHEN regexp_matches(title, '\d{4}\s\S+\s', 's')
            THEN regexp_extract(title, '\d{4}\s(\S+\s.*)$', 1, 's') ELSE '' END AS model_detail
FROM seed_vins
