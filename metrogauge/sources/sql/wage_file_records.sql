-- The non-empty lines of the wage files as fields. The header has row_no 0.
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no,
       [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM $wage_file_lines
WHERE raw_line <> ''
