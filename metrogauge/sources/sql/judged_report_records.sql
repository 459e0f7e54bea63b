-- The report records with their tokens and the first check that they fail, if any.
SELECT *, regexp_extract_all(code_text, '[^[:space:]]+') AS codes,
       regexp_extract_all(data_text, '[^[:space:]]+') AS numbers,
       CASE WHEN len(codes) <> 2 THEN 'code_tokens'
            WHEN len(numbers) <> 7 THEN 'data_tokens'
            WHEN false IN [regexp_full_match(regexp_replace(n, '\.', ''), '[0-9]+') FOR n IN numbers] THEN 'not_numeric'
            WHEN true IN [contains(n, '.') OR length(n) > 18 FOR n IN numbers[1:6]] THEN 'not_integer' END AS reason
FROM $fixed_width_records
