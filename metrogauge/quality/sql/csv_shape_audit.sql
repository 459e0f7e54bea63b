WITH lines AS (
    SELECT 'wage' AS source, file_name, line_no, raw_line FROM $wage_file_lines
    UNION ALL
    SELECT 'metro_list', 'metros.csv', line_no, line_text FROM metro_list_lines
), measured AS (
    SELECT *, len(string_split(raw_line, ',')) AS inferred_columns FROM lines WHERE raw_line <> ''
)
SELECT *, if(source = 'wage', first(inferred_columns) OVER (PARTITION BY source, file_name ORDER BY line_no), 3)
              AS expected_columns
FROM measured
QUALIFY inferred_columns <> expected_columns
