SELECT * FROM $permit_candidates c
WHERE source = 'cache' OR NOT EXISTS (SELECT 1 FROM permit_rows WHERE data_year = c.year AND data_month = c.month)
