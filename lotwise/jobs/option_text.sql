-- Each sheet's option values in option-row order, each followed by a comma.
SELECT sheet_id, string_agg(coalesce(value, '') || ',', '' ORDER BY option_row_id) AS options
FROM sheet_option_snapshot GROUP BY sheet_id
